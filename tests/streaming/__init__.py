"""Tests for the Structured Streaming utilities."""
