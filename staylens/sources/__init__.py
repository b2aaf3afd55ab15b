"""Readers and writers: Parquet tables, delimited text, snapshots and result sinks."""
