"""Readers and writers: Parquet tables, raw requests, JDBC and JSON export."""
