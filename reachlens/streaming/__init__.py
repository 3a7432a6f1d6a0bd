"""Structured Streaming ingestion of posting history."""
