"""Structured Streaming building blocks: sinks, deduplication and progress logging."""
