"""Data I/O: schemas, delivered files, CSV exports and persisted tables."""
