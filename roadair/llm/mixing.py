"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

To upsample a source by 2.4x, every document is first copied twice. For the remaining 0.4, each
document gets an inclusion probability proportional to its priority and is ranked by its random
odds divided by its inclusion odds. The lowest ranks form a fixed-size sample, so each source
gets much closer to its target than it would with independent sampling.

Only sizes and ranks are shuffled. Documents stay in their partitions and are compared with one
rank cutoff per source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from roadair.llm.frames import (
    broadcast_if_small,
    temp_column_name,
    stored,
    as_string,
    uniform,
    with_computed,
)
from roadair.llm.text import TextBatch
from roadair.operators.frames import with_running_total
from roadair.session import create_small_dataframe

# Each source's ranking is split into blocks of about this many documents, summed independently.
DOCUMENTS_PER_BLOCK = 256
MAX_BLOCKS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Target mix configuration. Document size is the word count, split on ASCII whitespace.

    A budget of `total` times the corpus size is allocated to sources by `weights`: a mapping, or a
    DataFrame with `source` and `weight` columns. Sources without a positive weight are excluded.
    Each source is capped at `most_copies` times its size, and the excess is redistributed.
    `priority` maps document size to a relative sampling weight and may reference other columns.
    The default favours articles over fragments. `fixed` sets the unit of the sample size: `words`
    brings each source within half a document of its target, while `documents` uses the sum of the
    inclusion probabilities.
    """

    weights: Mapping[str | None, float] | DataFrame
    total: float = 1.0
    most_copies: int = 3
    priority: Callable[[Column], Column] = log1p
    fixed: Literal["words", "documents"] = "words"
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.total, self.most_copies) < 0:
            raise ValueError("total and most_copies cannot be negative")
        if self.fixed not in ("words", "documents"):
            raise ValueError("a sample's size is fixed in 'words' or in 'documents'")


def with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to a materialised table of per-source `source_size` and `weight`.

    Each iteration caps the sources that reach their limit and redistributes the remaining budget.
    """
    weight = col("weight")
    limit = col("source_size") * float(config.most_copies)
    word_budget = config.total * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = (weight > 0) & (allocation >= limit)
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, remaining_weight = sources_df.agg(*aggs).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return sources_df.withColumn("target", least(allocation, limit))
        allocation = (word_budget - (capped_words or 0)) * weight / remaining_weight
        prev_n_capped = n_capped


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add or replace the `size`, `source_size`, `target`, `inclusion` and `copies` columns.

    `docs` must have `doc_id`, `source` and `text`. Null or empty texts have size 0, and a null
    source is treated as a regular source. Documents without a positive, finite priority are
    sampled last. The random draw depends only on the seed, id and text, so results are
    deterministic and ids may be null. Duplicate rows are ranked as one document of their combined
    size and are either all sampled or all skipped, whichever is closer to the source's target.
    """
    plan_col = temp_column_name()
    output_cols = ("size", "source_size", "target", "inclusion", "copies")
    return (
        _with_plan(docs, config, plan_col)
        .withColumns({c: col(plan_col)[c] for c in output_cols})
        .drop(plan_col)
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, unchanged, repeated by the number of `copies` that `plan_mix` assigns it."""
    plan_col = temp_column_name()
    repeats = explode(array_repeat(lit(0), col(plan_col)["copies"].cast("int")))
    return (
        _with_plan(docs, config, plan_col).withColumn(plan_col, repeats).drop(plan_col)
    )


def _with_plan(docs: DataFrame, config: MixConfig, plan_col: str) -> DataFrame:
    size_col = temp_column_name()
    quota_col = temp_column_name()
    sized_df = with_computed(docs, _word_counts, f"{size_col} long", as_string())
    priority = config.priority(col(size_col)).cast("double")
    is_valid_priority = (priority > 0) & (priority < float("inf"))
    unit_struct = struct(
        as_string("source").alias("source"),
        col(size_col).alias("size"),
        when(is_valid_priority, priority).otherwise(0.0).alias("priority"),
        uniform(lit(config.seed), "doc_id", as_string()).alias("draw"),
    )
    annotated_df = sized_df.withColumn(plan_col, unit_struct)
    units_df = stored(annotated_df.select(col(plan_col).alias("unit")), "mix-units")
    quotas_df = _compute_quotas(units_df, config)
    n_sources = quotas_df.count()
    cutoffs_df = stored(
        _with_rank_cutoffs(units_df, quotas_df, n_sources, config), "mix-quotas"
    )

    unit, quota = col(plan_col), col(quota_col)
    quota_lookup_df = broadcast_if_small(
        cutoffs_df.select(struct("*").alias(quota_col)), n_sources
    )
    is_sampled = coalesce(_rank(unit, quota) <= quota["cut"], lit(False))
    plan = struct(
        unit["size"].alias("size"),
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        _inclusion_probability(unit, quota).alias("inclusion"),
        (quota["whole"] + is_sampled.cast("long")).alias("copies"),
    )
    joined_df = annotated_df.join(
        quota_lookup_df, unit["source"].eqNullSafe(quota["source"])
    )
    return joined_df.withColumn(plan_col, plan).drop(size_col, quota_col)


def _word_counts(texts) -> list:
    return [TextBatch.of(texts).words().counts]


def _compute_quotas(units_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, number of full copies, sampling rate and sample size."""
    weights = config.weights
    if not isinstance(weights, DataFrame):
        schema = StructType.fromDDL("source string, weight double")
        weights = create_small_dataframe(units_df.sparkSession, weights.items(), schema)
    weights = weights.groupBy(col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = (
        units_df.groupBy("unit.source")
        .agg(
            count("*").alias("documents"),
            F.sum("unit.size").alias("source_size"),
            F.sum("unit.priority").alias("priority"),
            F.sum(col("unit.size") * col("unit.priority")).alias("mass"),
        )
        .join(weights, col("source").eqNullSafe(col("named")), "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_copies * col("source_size")
    rate = coalesce(try_divide(remainder, "mass"), lit(0.0))
    n_blocks = least(ceil(col("documents") / DOCUMENTS_PER_BLOCK), lit(MAX_BLOCKS))
    return with_targets(stored(sources_df, "mix-sources"), config).select(
        "source",
        "source_size",
        "target",
        full_copies.alias("whole"),
        rate.alias("rate"),
        (
            remainder if config.fixed == "words" else F.round(rate * col("priority"))
        ).alias("sample_size"),
        n_blocks.alias("blocks"),
    )


def _inclusion_probability(unit: Column, quota: Column) -> Column:
    return least(unit["priority"] * quota["rate"], lit(1.0))


def _rank(unit: Column, quota: Column) -> Column:
    """Return the Pareto ranking key `q / (1 + q)`, where `q` is random odds over inclusion odds.

    The random draw breaks ties at 0 and 1.
    """
    draw = unit["draw"]
    inclusion_prob = _inclusion_probability(unit, quota)
    q_numerator = draw * (1 - inclusion_prob)
    q_denominator = (1 - draw) * inclusion_prob
    return struct(
        (q_numerator / (q_numerator + q_denominator)).alias("odds"), draw.alias("draw")
    )


def _with_rank_cutoffs(
    units_df: DataFrame, quotas_df: DataFrame, n_sources: int, config: MixConfig
) -> DataFrame:
    """Add `cut`, the maximum rank in each source's sample, or null if the sample is empty."""
    unit, quota = col("unit"), col("quota")
    active_quotas_df = quotas_df.filter("sample_size > 0").select(
        struct("*").alias("quota")
    )
    join_condition = unit["source"].eqNullSafe(quota["source"])
    odds = _rank(unit, quota)["odds"]
    # Map each rank to the draw a typical document would need, which is roughly uniform.
    fraction = quota["target"] / quota["source_size"] - quota["whole"]
    block_key = odds * fraction / (odds * fraction + (1 - odds) * (1 - fraction))
    # Documents with inclusion probability 1 or 0 are bucketed by draw into separate blocks.
    block_key = (
        when(odds == 0, unit["draw"] - 1)
        .when(odds == 1, unit["draw"] + 1)
        .otherwise(block_key)
    )
    rank = _rank(unit, quota).alias("rank")
    block = floor(block_key * quota["blocks"]).alias("block")
    ranked_df = (
        units_df.join(broadcast_if_small(active_quotas_df, n_sources), join_condition)
        .groupBy("unit.source", "quota.sample_size", rank, block)
        .agg(F.sum(unit["size"] if config.fixed == "words" else lit(1)).alias("amount"))
    )
    cutoffs_df = (
        with_running_total(ranked_df, "amount", ["source"], "rank", col("block"))
        .filter(col("running_total") - col("amount") / 2 <= col("sample_size"))
        .groupBy(col("source").alias("cut_source"))
        .agg(F.max("rank").alias("cut"))
    )
    joined_df = quotas_df.join(
        cutoffs_df, col("source").eqNullSafe(col("cut_source")), "left"
    )
    return joined_df.drop("cut_source")
