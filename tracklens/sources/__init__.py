"""Readers and writers: declared table schemas, files (text, delimited, CSV, JSON lines,
Parquet), JDBC databases and catalog tables."""
