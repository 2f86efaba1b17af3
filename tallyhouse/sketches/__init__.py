"""Approximate aggregations using mergeable sketches, which bound shuffle size for skewed keys."""
