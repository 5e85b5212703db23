"""Structured Streaming jobs: continuous ingestion and change-feed following."""
