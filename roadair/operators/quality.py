"""Data quality reports: rejected records, join coverage, and late or revised readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_seconds,
    when,
    xxhash64,
)

from roadair.functions import geo, times
from roadair.functions.numeric import clamp, finite_or_null, is_finite, is_missing
from roadair.operators import cleansing
from roadair.operators.cleansing import DEFAULT_RULES, CleaningRules
from roadair.operators.frames import first_matching_reason, with_column_no_pushdown
from roadair.schemas import CELL_HOUR_KEY

# Maps each audited stage to the names of its input and output row counts.
AUDIT_STAGES = {
    "air_valid": ("air_raw", "air_valid"),
    "air_dedup": ("air_valid", "air_silver"),
    "air_hourly": ("air_silver", "air_hourly"),
    "air_joined": ("air_hourly", "gold"),
    "traffic_valid": ("traffic_raw", "traffic_valid"),
    "traffic_dedup": ("traffic_valid", "traffic_silver"),
    "traffic_joined": ("traffic_silver", "gold"),
    "train": ("gold", "train"),
    "test": ("gold", "test"),
}

# A sketch of 2 ** 14 hashes is exact up to that many values and within about 1% beyond.
SKETCH_SIZE_LOG2 = 14


def air_rejection_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the rejection reason for a raw reading, or null if it is valid."""
    value = col("value")
    raw_timestamp = col("date.utc")
    return first_matching_reason(
        {
            "missing_value": is_missing(value),
            "missing_time": raw_timestamp.isNull(),
            "bad_time": cleansing.parse_air_time(raw_timestamp, rules).isNull(),
            "missing_location": col("location_id").isNull(),
            "out_of_range": ~value.between(*rules.pm25_range),
        }
    )


def traffic_rejection_reason() -> Column:
    """Return the rejection reason for a raw road sample, or null if it is valid."""
    speed = col("currentSpeed")
    return first_matching_reason(
        {
            "missing_cell": col("station_id").isNull(),
            "missing_speed": is_missing(speed),
            "missing_hour": col("hour").isNull(),
            "bad_speed": ~is_finite(speed) | (speed <= 0),
        }
    )


def rejected_air(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw readings that cleaning rejects, with all their columns and a `reason`."""
    flagged = with_column_no_pushdown(records, "reason", air_rejection_reason(rules))
    return flagged.filter(col("reason").isNotNull())


def suspect_traffic(records: DataFrame) -> DataFrame:
    """Return raw samples that are `rejected`, or pass but distort the join or congestion index."""
    captured_hour = times.utc_hour(times.parse_iso_instant(col("captured_at")))
    free_flow_speed = col("freeFlowSpeed")
    warning_reason = first_matching_reason(
        {
            "bad_time": col("captured_hour").isNull(),
            "hour_mismatch": col("hour") != col("captured_hour"),
            "bad_free_flow": ~is_finite(free_flow_speed) | (free_flow_speed <= 0),
        }
    )
    return (
        with_column_no_pushdown(records, "captured_hour", captured_hour)
        .withColumn("reason", coalesce(traffic_rejection_reason(), warning_reason))
        .withColumn("rejected", traffic_rejection_reason().isNotNull())
        .filter(col("reason").isNotNull())
        .drop("captured_hour")
    )


def position_cells(air_records: DataFrame, traffic_records: DataFrame) -> DataFrame:
    """Map each feed's distinct positions to cells and count rows ingested with a different cell."""
    air = cleansing.flatten_air(air_records).select(
        lit("air").alias("feed"), "lat", "lon"
    )
    traffic = traffic_records.select(
        lit("traffic"), "sample_lat", "sample_lon", "station_id"
    )
    position = [finite_or_null(col(axis)).alias(axis) for axis in ("lat", "lon")]
    mismatch_count = when(col("landed") != col("station_id"), col("count")).otherwise(0)
    return (
        air.unionByName(
            traffic.toDF("feed", "lat", "lon", "landed"), allowMissingColumns=True
        )
        .groupBy("feed", *position, "landed")
        .count()
        .withColumn("station_id", geo.cell_key(col("lat"), col("lon")))
        .groupBy("feed", "lat", "lon", "station_id")
        .agg(F.sum("count").alias("records"), F.sum(mismatch_count).alias("mismatched"))
    )


def _count_rows_per_cell_hour(
    air_silver: DataFrame, traffic_silver: DataFrame
) -> DataFrame:
    """Count the `air` and `traffic` rows for every cell-hour present in either feed."""
    air = air_silver.select(*CELL_HOUR_KEY, lit(True).alias("is_air"))
    traffic = traffic_silver.select(*CELL_HOUR_KEY, lit(False).alias("is_air"))
    return (
        air.unionByName(traffic)
        .groupBy(*CELL_HOUR_KEY)
        .agg(count_if("is_air").alias("air"), count_if(~col("is_air")).alias("traffic"))
    )


def join_coverage(air_silver: DataFrame, traffic_silver: DataFrame) -> DataFrame:
    """Count the gold join's matched, air-only and traffic-only hours per cell and day."""
    has_air = col("air") > 0
    has_traffic = col("traffic") > 0
    return (
        _count_rows_per_cell_hour(air_silver, traffic_silver)
        .groupBy("station_id", "date_key")
        .agg(
            count_if(has_air & has_traffic).alias("matched_hours"),
            count_if(~has_traffic).alias("air_only_hours"),
            count_if(~has_air).alias("traffic_only_hours"),
        )
    )


def row_audit(
    air_records: DataFrame, traffic_records: DataFrame, is_test: Column
) -> DataFrame:
    """Count the input, output and removed rows of each stage, from the raw feeds to training.

    `is_test` is a predicate on a gold row's key that is true for rows in the test set.
    """
    in_gold = (col("air") > 0) & (col("traffic") > 0)
    counts = _count_rows_per_cell_hour(
        cleansing.clean_air_values(air_records),
        cleansing.clean_traffic_speeds(traffic_records),
    ).agg(
        F.sum("air").alias("air_silver"),
        count_if(col("air") > 0).alias("air_hourly"),
        F.sum("traffic").alias("traffic_silver"),
        count_if(in_gold).alias("gold"),
        count_if(in_gold & ~is_test).alias("train"),
        count_if(in_gold & is_test).alias("test"),
    )
    for feed, records, reason in (
        ("air", air_records, air_rejection_reason()),
        ("traffic", traffic_records, traffic_rejection_reason()),
    ):
        validation_counts = records.agg(
            count("*").alias(f"{feed}_raw"),
            count_if(reason.isNull()).alias(f"{feed}_valid"),
        )
        counts = counts.unionByName(validation_counts, allowMissingColumns=True)

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    stages = [
        struct(
            lit(stage).alias("stage"),
            sum_or_zero(input_col).alias("rows_in"),
            sum_or_zero(output_col).alias("rows_out"),
            (sum_or_zero(input_col) - sum_or_zero(output_col)).alias("removed"),
        )
        for stage, (input_col, output_col) in AUDIT_STAGES.items()
    ]
    return counts.agg(array(*stages).alias("stages")).select(inline("stages"))


def reading_revisions(valid_readings: DataFrame) -> DataFrame:
    """Return the readings whose value changed between ingestion runs."""
    reading_key = ["location_id", "measured_at_utc"]
    version = struct("run_ts", "value")
    return (
        valid_readings.groupBy(*reading_key, "run_ts")
        .agg(F.max("value").alias("value"))
        .groupBy(*reading_key)
        .agg(
            count("*").alias("runs"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
            (F.min("value") != F.max("value")).alias("revised"),
        )
        .filter("revised")
        .select(
            *reading_key,
            "runs",
            col("first.run_ts").alias("first_run_ts"),
            col("last.run_ts").alias("last_run_ts"),
            col("first.value").alias("first_value"),
            col("last.value").alias("last_value"),
        )
    )


def arrival_delay_profile(
    valid_readings: DataFrame, max_delay_hours: int = times.HOURS_PER_WEEK
) -> DataFrame:
    """Build a histogram of hours to first arrival, clamped from -1 (early) to `max_delay_hours`."""
    readings = with_column_no_pushdown(
        valid_readings, "run_at", times.parse_run_stamp(col("run_ts"))
    )
    delay_seconds = unix_seconds(F.min("run_at")) - unix_seconds("measured_at_utc")
    delay_hours = clamp(
        floor(delay_seconds / times.SECONDS_PER_HOUR), -1, max_delay_hours
    )
    histogram = (
        readings.filter(col("run_at").isNotNull())
        .groupBy("location_id", "measured_at_utc")
        .agg(delay_hours.cast("int").alias("delay_hours"), count("*").alias("records"))
        .groupBy("delay_hours")
        .agg(count("*").alias("readings"), F.sum("records").alias("records"))
    )
    # Only one row per hour of delay remains, so this unpartitioned window is small.
    running_window = Window.orderBy("delay_hours")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("readings").over(running_window) / F.sum("readings").over(
        total_window
    )
    return histogram.withColumn("cumulative_share", share)


def daily_distinct_counts(valid_readings: DataFrame) -> DataFrame:
    """Estimate distinct sensors, cells and readings per day, and overall under a null `date_key`.

    One pass builds a theta sketch per day, and the overall counts come from their union. A theta
    sketch keeps the smallest hashes, so neither row order nor duplicates affect the estimate.
    """
    key_hashes = {
        "sensors": xxhash64("location_id"),
        "cells": xxhash64(geo.snap_to_grid(col("lat")), geo.snap_to_grid(col("lon"))),
        "readings": xxhash64("location_id", "measured_at_utc"),
    }
    daily_sketches = valid_readings.groupBy("date_key").agg(
        count("*").alias("records"),
        *(
            theta_sketch_agg(key_hash, SKETCH_SIZE_LOG2).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    rollup_key = explode(array("date_key", lit(None).cast("date")))
    default_total_row = daily_sketches.sparkSession.range(1, numPartitions=1).toDF(
        "records"
    )
    return (
        daily_sketches.withColumn("date_key", rollup_key)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("date_key")
        .agg(
            F.sum("records").alias("records"),
            *(
                theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(
                    name
                )
                for name in key_hashes
            ),
        )
    )
