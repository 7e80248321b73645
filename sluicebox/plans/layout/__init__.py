"""File layout jobs: sizing, compaction, clustering and partition repair, each with a report."""
