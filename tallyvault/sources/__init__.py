"""Schema definitions and table I/O on shared storage."""
