"""Text corpus preparation for language model training. Nothing else in wickline depends on it."""
