"""Ingest source data from a database, text dumps, staging tables and change logs."""
