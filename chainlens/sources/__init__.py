"""Input schemas, table scans, stage tables and report sinks."""
