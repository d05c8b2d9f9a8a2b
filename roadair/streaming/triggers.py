"""Helpers for starting streams with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Build a writer with trigger interval `every` (e.g. '5 minutes'), or availableNow if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def for_each_batch(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query calling `apply` with each micro-batch and its ID. A restart may replay one."""
    return build_stream_writer(stream, checkpoint, every).foreachBatch(apply).start()
