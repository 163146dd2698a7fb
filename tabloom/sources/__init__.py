"""Readers and writers: Parquet tables, CSV, JSON, JDBC, uploaded files, documents and audio recordings."""
