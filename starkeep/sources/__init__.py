"""Readers and writers for Parquet, catalogs, databases, delimited text and scratch storage."""
