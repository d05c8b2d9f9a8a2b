"""Incrementally update silver and gold, rewriting only the dates affected by new records.

Conflicts between new and existing records are resolved by the cleaning rules, never by arrival
order. The tables therefore always match a full rebuild, even if files are reordered or reapplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from roadair.monitoring import log
from roadair.operators import cleansing
from roadair.operators.cleansing import DEFAULT_RULES, CleaningRules
from roadair.operators.envelopes import MEASUREMENTS, SEGMENTS, extract_landed_records
from roadair.operators.frames import apply_with_daily_partitioning
from roadair.operators.gold import join_stored_feeds
from roadair.session import run_concurrently
from roadair.sources.store import DatePartitionedTable, Dates, Warehouse


def upsert_air(
    records: DataFrame,
    table: DatePartitionedTable,
    rules: CleaningRules = DEFAULT_RULES,
) -> Dates:
    """Clean and upsert raw readings into air silver, and return the affected dates."""
    return table.merge(
        cleansing.clean_air(records, rules), cleansing.latest_air, by="location_id"
    )


def upsert_traffic(
    records: DataFrame,
    table: DatePartitionedTable,
    rules: CleaningRules = DEFAULT_RULES,
) -> Dates:
    """Clean and upsert raw samples into traffic silver, and return the affected dates."""
    samples = cleansing.clean_traffic(records, rules)
    return table.merge(samples, cleansing.latest_traffic, by="station_id")


def apply_landed_files(
    files: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> Dates:
    """Upsert landed files into silver, rebuild gold for the affected dates, and return those dates.

    The dates are derived from the input files rather than from changed rows, so an interrupted job
    can be completed by rerunning it with the same files.
    """
    air_dates, traffic_dates = run_concurrently(
        warehouse.gold.spark,
        lambda: upsert_air(
            extract_landed_records(files, MEASUREMENTS), warehouse.air, rules
        ),
        lambda: upsert_traffic(
            extract_landed_records(files, SEGMENTS), warehouse.traffic, rules
        ),
    )
    dates = {*air_dates, *traffic_dates} - {None}
    gold = join_stored_feeds(warehouse.air.read(dates), warehouse.traffic.read(dates))
    warehouse.gold.replace_dates(gold, dates)
    log.info("%s: refreshed %d dates", warehouse.gold.path, len(dates))
    return dates


def with_change_type(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Label each row of `after` as 'inserted', 'updated' or 'unchanged' relative to `before`."""
    values = struct(*(name for name in after.columns if name not in keys))
    previous_values = col("earlier")
    change_type = (
        when(previous_values.isNull(), "inserted")
        .when(previous_values == values, "unchanged")
        .otherwise("updated")
    )

    def join_previous(old: DataFrame, new: DataFrame) -> DataFrame:
        return new.join(old.select(*keys, values.alias("earlier")), keys, "left")

    joined = (
        apply_with_daily_partitioning(join_previous, before, after)
        if "hour" in keys
        else join_previous(before, after)
    )
    return joined.select(*after.columns, change_type.alias("change"))
