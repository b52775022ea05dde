"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame, its tables and a `Run`, and returns the running
query. All jobs resume from their checkpoint, and a replayed micro-batch replaces its own output.
"""
