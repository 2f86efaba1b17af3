"""Structured Streaming jobs that incrementally update warehouse tables.

The jobs set no watermark, so late rows are never dropped. Spark checkpoints their progress and
retries an interrupted micro-batch on restart, so every write here is idempotent.
"""

from tallyhouse.streaming.runner import Progress

__all__ = ["Progress"]
