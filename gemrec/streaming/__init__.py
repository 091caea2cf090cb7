"""Structured Streaming jobs: order-line ingestion, running aggregates and request serving."""
