"""Tests for the column functions."""
