"""Gold layer: page, editor and category analytics derived from valid events."""
