"""Table scans, message streams and sinks."""
