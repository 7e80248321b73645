"""Feed health reports: rejected, late, duplicate and missing events."""
