"""Structured Streaming jobs: continuous ingestion and change merging."""
