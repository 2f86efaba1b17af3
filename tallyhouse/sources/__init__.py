"""File and connector sources, plus relational database reads and writes."""

from tallyhouse.sources.source import Source

__all__ = ["Source"]
