"""Batch jobs that write tables: fetching, ingestion, upserts and maintenance."""
