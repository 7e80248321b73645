"""The silver layer: events flattened, validated, deduplicated and split into valid and rejected."""
