"""Structured Streaming ingest of the topic into the lake."""
