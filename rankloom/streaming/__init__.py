"""Streaming ingestion and incrementally maintained graph tables."""
