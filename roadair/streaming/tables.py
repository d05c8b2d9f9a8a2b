"""Incrementally update the silver and gold tables from streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadair.operators.cleansing import DEFAULT_RULES, CleaningRules
from roadair.operators.envelopes import RECORD_KINDS
from roadair.plans.incremental import apply_landed_files, upsert_air
from roadair.sources.landing import repartition_for_parsing
from roadair.sources.store import DatePartitionedTable, Warehouse
from roadair.streaming import triggers


def maintain_air_silver(
    air_records: DataFrame,
    table: DatePartitionedTable,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of raw readings into the air quality silver table."""
    return triggers.for_each_batch(
        air_records,
        lambda batch_df, _: upsert_air(batch_df, table, rules),
        checkpoint,
        trigger_interval,
    )


def maintain_warehouse(
    landed_files: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert landed files into silver and propagate inserts, updates and deletes to gold."""
    return triggers.for_each_batch(
        landed_files.filter(col("kind").isin([kind.name for kind in RECORD_KINDS])),
        lambda batch_df, _: apply_landed_files(
            repartition_for_parsing(batch_df), warehouse, rules
        ),
        checkpoint,
        trigger_interval,
    )
