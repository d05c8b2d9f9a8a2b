"""Quarantine raw rows rejected during cleaning so they can be inspected and replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadair.operators import quality
from roadair.operators.cleansing import DEFAULT_RULES, CleaningRules
from roadair.sources.store import overwrite_table


def quarantine_air(
    records: DataFrame, folder: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite `air_quarantine` under `folder` with the rejected readings, and return them."""
    return overwrite_table(
        quality.rejected_air(records, rules), folder, "air_quarantine"
    )


def quarantine_traffic(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite `traffic_quarantine` under `folder` with the suspect samples, and return them."""
    return overwrite_table(
        quality.suspect_traffic(records), folder, "traffic_quarantine"
    )
