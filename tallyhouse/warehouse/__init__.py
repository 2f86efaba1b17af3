"""Parquet tables registered in the Spark catalog, with safe write operations."""

from tallyhouse.warehouse.catalog import Warehouse

__all__ = ["Warehouse"]
