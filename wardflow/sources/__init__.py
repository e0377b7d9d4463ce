"""Table readers, request parsing and sinks."""
