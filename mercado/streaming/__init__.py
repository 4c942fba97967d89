"""Structured Streaming ingest, streaming aggregates and incremental master refresh."""
