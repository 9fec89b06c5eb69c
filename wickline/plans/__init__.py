"""Batch jobs that read input paths, chain operators and publish their results."""
