"""Parquet storage with atomic append, overwrite and merge operations."""
