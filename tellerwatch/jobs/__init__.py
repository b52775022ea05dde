"""Batch jobs that take DataFrames and paths, write tables, and return the written data."""
