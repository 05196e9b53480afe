"""Batch jobs. Each reads from a directory of tables or explicit paths and returns a DataFrame."""
