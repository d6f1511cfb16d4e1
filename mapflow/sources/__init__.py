"""Source file ingestion and table storage."""
