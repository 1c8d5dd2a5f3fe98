"""I/O for paginated feeds, topics, Parquet tables, CSV files and scratch storage."""
