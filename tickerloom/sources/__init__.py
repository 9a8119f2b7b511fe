"""Data I/O: explicit schemas, Parquet and CSV tables, and updatable stores."""
