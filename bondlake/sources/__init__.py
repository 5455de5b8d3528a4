"""Readers and writers: input tables, CSV lines, JDBC tables, Bronze JSON files, Parquet layers."""
