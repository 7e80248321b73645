"""Tests for the general-purpose operators."""
