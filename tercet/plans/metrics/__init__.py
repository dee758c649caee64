"""Host and database metrics pipelines: scrape ingestion, sample storage and dashboard panels."""
