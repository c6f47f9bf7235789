"""Readers and writers: Parquet tables, raw text dumps, CSV exports, JDBC."""
