"""Readers and writers for genomics text formats and the Parquet stores that pass data between jobs."""
