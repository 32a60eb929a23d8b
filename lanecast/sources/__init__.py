"""Table schemas, readers, the typed ingest with quarantine, and sinks."""
