"""Readers and writers: declared-schema table scans, JSON Lines, versioned Parquet."""
