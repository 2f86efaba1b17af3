"""Idempotent batch jobs that each process a time range in a single pass."""
