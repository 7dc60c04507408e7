"""Readers and writers for Parquet, delimited text, raw file payloads and keyed tables."""
