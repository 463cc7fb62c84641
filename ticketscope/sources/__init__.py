"""Sources and sinks: declared schemas, readers, table writers and ingest jobs."""
