"""Individual pipeline steps exposed as standalone queries for debugging unexpected results."""
