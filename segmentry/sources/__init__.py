"""Table readers and writers: named Parquet tables, CSV, databases, snapshots and merged tables."""
