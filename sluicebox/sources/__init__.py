"""Data sources and storage: landing files, snapshots and tables."""
