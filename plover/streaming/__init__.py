"""Structured Streaming jobs: sources, idempotent batch tables and the stream operators."""
