"""Data quality reports on records that the loads drop, miss or leave stale."""
