"""Readers and writers: input tables, exchange files, published tables and scratch space."""
