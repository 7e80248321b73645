"""Tests for the wiki change feed jobs."""
