"""Readers and writers: Parquet tables, XML fragments and documents, text lines."""
