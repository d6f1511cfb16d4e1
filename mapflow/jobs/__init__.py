"""Jobs that modify a warehouse: setup, ingestion, loads, merges and validation."""
