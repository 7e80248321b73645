"""Tests for data sources and table storage."""
