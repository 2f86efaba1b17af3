"""Warehouse transformations as DataFrame-to-DataFrame functions that do not modify tables."""
