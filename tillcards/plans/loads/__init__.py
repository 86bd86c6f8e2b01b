"""Jobs that ingest data and refresh stored tables."""
