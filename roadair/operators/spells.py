"""Merge consecutive intervals (gaps and islands) without sorting a whole series in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lag, lead, when


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    block_size: int,
    totals: Mapping[str, Callable[[str], Column]],
    alike: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's consecutive intervals into islands with a `start`, an `end` and `totals`.

    Intervals are first merged within time blocks. Only the first and last island of a block can
    extend into another block, so only those two take part in the per-key merge across blocks.

    Args:
        intervals: rows with integer `start` and `end`, non-overlapping within a key.
        max_gap: the maximum gap between an interval's end and the next start within an island.
        block_size: the length of a block, in the same unit. It does not affect the result.
        totals: an aggregate per value column. Each must be re-aggregatable, such as `F.sum`.
        alike: columns that start a new island when their value changes.
    """

    def merge_adjacent(
        df: DataFrame, partition_col: str, across_blocks: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("start")
        previous_end = lag("end").over(window)
        is_continuation = col("start") - previous_end <= max_gap
        for name in alike:
            is_continuation &= col(name) == lag(name).over(window)
        if across_blocks:
            is_continuation &= col("block") != lag("block").over(window)
        flagged = df.withColumns(
            {
                "begins": when(is_continuation, 0).otherwise(1),
                "at_edge": previous_end.isNull() | lead("start").over(window).isNull(),
            }
        )
        island_id = F.sum("begins").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            flagged.withColumn("spell", island_id)
            .groupBy(*keys, *alike, partition_col, "spell")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                bool_or("at_edge").alias("at_edge"),
                *(agg_fn(name).alias(name) for name, agg_fn in totals.items()),
            )
        )

    blocks = intervals.withColumn("block", floor(col("start") / block_size))
    block_islands = merge_adjacent(blocks, "block", across_blocks=False)
    keyed_islands = block_islands.withColumn(
        "lane", when(~col("at_edge"), col("block"))
    )
    return merge_adjacent(keyed_islands, "lane", across_blocks=True).select(
        *keys, *alike, "start", "end", *totals
    )
