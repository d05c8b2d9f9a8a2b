"""Full rebuild of the silver and gold tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadair.monitoring import observe_row_count, log
from roadair.operators.cleansing import (
    DEFAULT_RULES,
    CleaningRules,
    RepartitionFn,
    clean_air,
    clean_traffic,
)
from roadair.operators.envelopes import MEASUREMENTS, SEGMENTS, extract_landed_records
from roadair.operators.extras import with_extra_columns
from roadair.operators.gold import join_stored_feeds
from roadair.session import tune_parallelism, run_concurrently
from roadair.sources import filesystem
from roadair.sources.landing import LandingZone, LandingLayout, read_archive
from roadair.sources.store import (
    PARTITION_COLUMN,
    DatePartitionedTable,
    Warehouse,
    gather_dates,
)

Cleaner = Callable[[DataFrame, CleaningRules, RepartitionFn], DataFrame]


@dataclass(frozen=True)
class CleaningReport:
    """Counts of the raw rows read from a feed and the rows written to silver."""

    read: int
    kept: int

    @property
    def removed(self) -> int:
        return self.read - self.kept


@dataclass(frozen=True)
class RebuildReport:
    """The row counts of a rebuild."""

    air: CleaningReport
    traffic: CleaningReport
    joined: int


def write_silver(
    records: DataFrame,
    clean_fn: Cleaner,
    table: DatePartitionedTable,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningReport:
    """Overwrite a silver table with the cleaned `records`, counting rows during the write."""
    observed = observe_row_count(records)
    rows_written = table.replace_gathered(clean_fn(observed.frame, rules, gather_dates))
    report = CleaningReport(observed.value(), rows_written)
    log.info(
        "%s: read %d rows, kept %d, removed %d",
        table.path,
        report.read,
        rows_written,
        report.removed,
    )
    return report


def store_gold(gold: DataFrame, table: DatePartitionedTable) -> int:
    """Overwrite the gold table and return its row count."""
    rows_written = table.replace(gold)
    log.info("%s: joined %d rows", table.path, rows_written)
    return rows_written


def rebuild_silver(
    air_records: DataFrame,
    traffic_records: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
) -> list[CleaningReport]:
    """Overwrite both silver tables and return the air and traffic cleaning reports."""
    return run_concurrently(
        warehouse.gold.spark,
        lambda: write_silver(air_records, clean_air, warehouse.air, rules),
        lambda: write_silver(traffic_records, clean_traffic, warehouse.traffic, rules),
    )


def rebuild_from_records(
    air_records: DataFrame,
    traffic_records: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
) -> RebuildReport:
    """Rebuild silver and gold. Gold is built from stored silver, so raw rows are read only once."""
    air_report, traffic_report = rebuild_silver(
        air_records, traffic_records, warehouse, rules
    )
    gold = join_stored_feeds(warehouse.air.read(), warehouse.traffic.read())
    return RebuildReport(air_report, traffic_report, store_gold(gold, warehouse.gold))


def rebuild_from_landing(
    files: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    infer_fields: bool = False,
) -> RebuildReport:
    """Rebuild silver and gold from landed files, ignoring unrecognised and unreadable ones.

    Extra fields added by a provider are preserved on each row. With `infer_fields`, they are also
    written as typed columns by `write_wide_silver`.
    """
    air = extract_landed_records(files, MEASUREMENTS)
    traffic = extract_landed_records(files, SEGMENTS)
    report = rebuild_from_records(air, traffic, warehouse, rules)
    if infer_fields:
        write_wide_silver(warehouse)
    return report


def rebuild_tables(
    spark: SparkSession,
    landing: str | None,
    silver: str,
    gold: str,
    archive: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    layout: LandingLayout = LandingLayout(),
    infer_fields: bool = False,
) -> RebuildReport:
    """Rebuild the tables under `silver` and `gold` from a landing zone, an archive or both."""
    tune_parallelism(
        spark, sum(filesystem.size(spark, path) for path in (landing, archive) if path)
    )
    sources = [LandingZone(spark, landing, layout).read()] if landing else []
    if archive:
        sources.append(read_archive(spark, archive, layout))
    if not sources:
        raise ValueError("give a landing folder or an archive to rebuild from")
    files = reduce(DataFrame.unionByName, sources)
    return rebuild_from_landing(
        files, Warehouse.at(spark, silver, gold), rules, infer_fields
    )


def write_wide_silver(warehouse: Warehouse) -> Warehouse:
    """Write a `<name>_wide` copy of each silver table, with `extras` expanded into typed columns.

    The schema is inferred from the full silver table, so it does not depend on merge order.
    Returns a warehouse that uses the wide tables as its silver tables.
    """

    def write_wide_table(table: DatePartitionedTable) -> DatePartitionedTable:
        wide_df = with_extra_columns(table.read(), taken=[PARTITION_COLUMN, "feed"])
        wide_table = DatePartitionedTable(
            table.spark, f"{table.path}_wide", wide_df.schema
        )
        wide_table.replace(wide_df)
        log.info(
            "%s: extra columns %s",
            wide_table.path,
            wide_df.columns[len(table.schema) :],
        )
        return wide_table

    air, traffic = run_concurrently(
        warehouse.gold.spark,
        lambda: write_wide_table(warehouse.air),
        lambda: write_wide_table(warehouse.traffic),
    )
    return replace(warehouse, air=air, traffic=traffic)
