"""App conversion and fraud report pipelines, including feed ingestion from email."""
