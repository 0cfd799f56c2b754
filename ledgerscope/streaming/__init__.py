"""Structured Streaming jobs: extract ingestion and live monthly totals."""
