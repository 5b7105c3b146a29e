"""Source readers, landed-file ingestion and table writers."""
