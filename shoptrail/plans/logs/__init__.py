"""Access log parsing, ingestion, auditing and export."""
