"""Readers and writers: Parquet grids, array tiles and array files."""
