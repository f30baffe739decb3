"""Batch jobs that write files: the ETL pipeline, ingestion and exports."""
