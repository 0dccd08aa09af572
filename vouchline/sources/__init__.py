"""Data I/O: source schemas, CSV files, follow-up extracts, persisted tables and scratch storage."""
