"""Readers and writers for Parquet tables, CSV lines, zip archives and versioned outputs."""
