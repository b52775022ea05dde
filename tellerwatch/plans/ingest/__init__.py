"""Transaction ingestion and publishing: topic messages, wire records and training files."""
