"""Data I/O: source schemas, CSV and Parquet directories, streams and persisted tables."""
