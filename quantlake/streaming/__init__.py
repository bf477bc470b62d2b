"""Structured Streaming jobs: incremental tick bars and auction ingestion."""
