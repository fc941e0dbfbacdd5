"""Data I/O: table schemas, delimited and JSON files, and versioned outputs."""
