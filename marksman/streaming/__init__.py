"""Structured Streaming ingestion of arriving student records."""
