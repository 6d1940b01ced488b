"""Readers and writers: Parquet input tables, CSV seeds and exports, upload files."""
