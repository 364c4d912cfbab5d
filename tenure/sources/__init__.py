"""Readers and writers: Parquet, CSV, catalog tables and JDBC."""
