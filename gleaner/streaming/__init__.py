"""Structured Streaming jobs: upload ingestion and continuously updated analyses."""
