"""A Spark warehouse for code-hosting events and room temperature readings."""

__version__ = "0.1.0"
