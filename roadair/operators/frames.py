"""Relational building blocks that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

# Number of salt buckets a hot key is split across.
NUM_SALT_BUCKETS = 1024

# Only this many of the largest keys are salted in a join; any other holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    Spark inlines a column's expression into every filter that it pushes down. Generator output is
    not inlined, while filters on the other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expression)))


def keep_greatest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the greatest row by `order` (nulls lowest, NaN highest).

    Spark applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(desc_nulls_last(column) for column in order)
    )
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def apply_with_daily_partitioning(
    transform: Callable[..., DataFrame], *dfs: DataFrame
) -> DataFrame:
    """Apply `transform(*dfs)` so that shuffles co-locate the 24 hours of an otherwise equal key.

    A sensor's hourly rows share most column values, so they compress much better when co-located,
    both in this shuffle and in downstream shuffles and writes.

    `transform` may use `hour` only as a key, and must return it. It receives `hour` encoded as a
    struct of whole days and an array with one null per remaining hour. Encoded hours of the same
    day stay distinct but have the same hash.
    """
    hour = col("hour")
    nulls = array_repeat(lit(None).cast("boolean"), pmod(hour, lit(24)).cast("int"))
    key = when(
        hour.isNotNull(), struct(floor(hour / 24).alias("days"), nulls.alias("rest"))
    )
    result = transform(*(df.withColumn("hour", key) for df in dfs))
    return result.withColumn(
        "hour", (hour["days"] * 24 + array_size(hour["rest"])).cast("int")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Add group-level aggregates to every row, without shuffling a whole group to one task.

    Rows are salted by `spread_by`, which should vary within a group. A group's aggregates are
    replicated only to the salts it uses, so small groups cost nothing extra. The join on `keys`
    is null-safe. `df` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(NUM_SALT_BUCKETS)))
    key_aliases = {key: f"_group_{key}" for key in [*keys, "_salt"]}
    groups = (
        salted.groupBy(*keys)
        .agg(
            collect_set("_salt").alias("_salt"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .withColumn("_salt", explode("_salt"))
        .withColumnsRenamed(key_aliases)
    )
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    # Both sides scale with the input, but Spark would broadcast one whose source files are small.
    return salted.join(groups.hint("merge"), join_condition).drop(
        "_salt", *key_aliases.values()
    )


def with_running_total(
    df: DataFrame, value_col: str, keys: Sequence[str], order: str, block: Column
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value_col`, without sorting a whole group.

    `block` splits a group into a bounded number of ranges and must be non-decreasing in `order`.
    Each block is summed separately and offset by the total of earlier blocks. `df` is read twice.
    """
    block_key = struct(struct(*keys).alias("of"), block.alias("number"))
    blocked = df.withColumn("_block", block_key)
    offset_window = Window.partitionBy("_block.of").orderBy("_block.number")
    offsets = (
        blocked.groupBy("_block")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            "_block",
            (F.sum(value_col).over(offset_window) - col(value_col)).alias("_start"),
        )
    )
    total = col("_start") + F.sum(value_col).over(
        Window.partitionBy("_block").orderBy(order)
    )
    result = blocked.join(offsets.hint("merge"), "_block").withColumn(
        "running_total", total
    )
    return result.drop("_block", "_start")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = 256,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output across tasks.

    Spark's built-in skew handling is based on input bytes, so it misses keys with small input but
    high fan-out. Here the `left` rows of such a key are salted, and its `right` rows are replicated
    to every salt. `left` is read twice.
    """
    hot_keys = broadcast(
        left.groupBy(*keys)
        .agg(
            least(ceil(count("*") / rows_per_salt), lit(NUM_SALT_BUCKETS)).alias(
                "_slices"
            )
        )
        .filter(col("_slices") > 1)
        .orderBy(desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_slice", salt)
            .drop("_slices")
        )

    salted_left = add_salt(left, pmod(xxhash64(*spread_by), num_salts))
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    # A sort-merge join buffers one salt bucket at a time and keeps the buckets in separate tasks.
    return replicated_right.join(salted_left.hint("merge"), [*keys, "_slice"]).drop(
        "_slice"
    )


def split_into_overlapping_blocks(
    df: DataFrame, position: Column, size: int, look_back: int, look_ahead: int = 0
) -> DataFrame:
    """Split a series into overlapping blocks of `size` positions to bound window partition size.

    A row is replicated to every `block` whose window frames can include it; `at_home` flags the
    copy in its own block. Add `block` to the window's partition keys, then filter on `at_home`.
    """
    first = floor((position - look_ahead) / size)
    last = floor((position + look_back) / size)
    replicated = df.withColumn("block", explode(sequence(first, last)))
    return replicated.withColumn("at_home", col("block") == floor(position / size))


def fill_missing_keys(
    df: DataFrame, key: str, values: Iterable, zero: Sequence[str]
) -> DataFrame:
    """Complete a grouped result with a row for each of a small set of known `values` of `key`.

    In the added rows, the count columns listed in `zero` are 0 and the other columns are null.
    """
    expected_keys = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(key)
    )
    return expected_keys.join(df, key, "left").fillna(0, subset=list(zero))


def first_matching_reason(reasons: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(*(when(condition, name) for name, condition in reasons.items()))


def quoted(name: str) -> str:
    """Backtick-quote a name from data or config for safe use as a column or table identifier."""
    return "`" + name.replace("`", "``") + "`"
