"""Sinks: versioned Parquet tables, dated CSV backups and scratch space, on any Hadoop file system."""
