"""Tests for the sluicebox library."""
