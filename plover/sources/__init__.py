"""Table schemas, raw-line readers and writers."""
