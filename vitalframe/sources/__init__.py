"""I/O for Parquet tables, shared scratch storage and request transports."""
