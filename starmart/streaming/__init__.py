"""Structured Streaming jobs: CSV drop ingestion and the live monthly sales summary."""
