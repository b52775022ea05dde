"""Streaming queries that maintain state across micro-batches."""
