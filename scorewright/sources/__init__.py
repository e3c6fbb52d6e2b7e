"""Input tables: declared schemas, readers, CSV ingest and sinks."""
