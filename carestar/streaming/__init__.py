"""Structured Streaming ingest of newly landed files into bronze."""
