"""Data I/O: table schemas, CSV files and crash-safe table storage."""
