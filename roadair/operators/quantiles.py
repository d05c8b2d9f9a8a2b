"""Exact quantiles for groups of any size.

Spark's `percentile` keeps all distinct values of a group in one task's memory. Here a first pass
brackets each quantile with a bounded sketch. A second pass builds a histogram with one bin per
range outside the brackets and one per distinct value inside them (a few in ten thousand). Sketch
accuracy affects only the number of bins, never the result.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from roadair.operators.frames import with_group_aggregates, with_running_total
from roadair.session import materialize

# A sketch's rank error is at most the row count divided by this value.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    spread_by: Sequence[str],
    means: Sequence[str] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per group with its `rows` count and named, linearly interpolated quantiles.

    Args:
        df: the input, which is read twice. Rows with a null `value` are excluded.
        spread_by: columns that vary within a group, used to salt hot keys.
        means: additional columns to average in the same aggregation.
    """
    x = col(value)
    first_pass = {
        "rows": count("*"),
        "edges": quantile_bracket_bounds(x, quantiles, accuracy),
    }
    bracketed = with_group_aggregates(
        df.filter(x.isNotNull()), keys, first_pass, spread_by
    )
    return quantiles_in_brackets(bracketed, keys, value, quantiles, means)


def quantile_bracket_bounds(
    value: Column, quantiles: Mapping[str, float], accuracy: int = SKETCH_ACCURACY
) -> Column:
    """Return the first-pass aggregate: a lower and an upper bound for each quantile."""
    margin = 3 / accuracy
    probs = [
        min(1.0, max(0.0, p + delta))
        for p in quantiles.values()
        for delta in (-margin, margin)
    ]
    return percentile_approx(value, probs, accuracy)


def quantiles_in_brackets(
    bracketed: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    means: Sequence[str] = (),
) -> DataFrame:
    """Run the second pass on non-null values that have their group's `rows` and bracket `edges`."""
    x, edges = col(value), col("edges")
    brackets = [(edges[2 * i], edges[2 * i + 1]) for i in range(len(quantiles))]
    in_bracket = reduce(operator.or_, (x.between(low, high) for low, high in brackets))
    num_brackets_below = sum((high < x).cast("int") for _, high in brackets)
    bins = bracketed.groupBy(
        *keys,
        "rows",
        num_brackets_below.alias("stretch"),
        when(in_bracket, x).alias("listed"),
    ).agg(
        F.min(x).alias("low"),
        F.max(x).alias("high"),
        count("*").alias("size"),
        *(F.sum(name).alias(name) for name in means),
    )
    rounded_low = col("low").cast("float")
    ranked = with_running_total(
        materialize(bins), "size", keys, order="low", block=rounded_low
    )
    return ranked.groupBy(*keys, "rows").agg(
        *(_interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
        *((F.sum(name) / col("rows")).alias(name) for name in means),
    )


def _interpolate_quantile(probability: float) -> Column:
    position = (col("rows") - 1) * probability
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    interpolated = lower + (position - floor(position)) * (upper - lower)
    return when(lower == upper, lower).otherwise(interpolated)


def _value_at_rank(rank: Column) -> Column:
    """Aggregate bins to the value at `rank`, which is inside a bracket or directly next to one."""
    last_rank = col("running_total") - 1
    in_bin = rank.between(last_rank - col("size") + 1, last_rank)
    return F.max(when(rank == last_rank, col("high")).when(in_bin, col("low")))


def approximate_quantiles(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return aggregates for the named quantiles from one sketch. Each is an observed value."""
    estimates = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
