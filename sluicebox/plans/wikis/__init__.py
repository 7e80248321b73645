"""The wiki dimension: current state, history and event enrichment."""
