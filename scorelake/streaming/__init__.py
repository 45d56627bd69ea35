"""Incremental jobs over append-only extracts (Structured Streaming)."""
