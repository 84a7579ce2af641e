"""Readers and writers: raw inputs (Parquet extracts, CSV, SAS) and curated lake tables."""
