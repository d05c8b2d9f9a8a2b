"""Hourly sensor time series: gap interpolation and name and cell change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from roadair.functions import geo, times
from roadair.operators.frames import split_into_overlapping_blocks, with_running_total
from roadair.operators.spells import merge_intervals
from roadair.session import materialize

MAX_FILL_HOURS = 3

_WEEK_MICROS = times.HOURS_PER_WEEK * times.MICROS_PER_HOUR
_UNBOUNDED_GAP = 2**62


def fill_gaps(air_silver: DataFrame, max_gap_hours: int = MAX_FILL_HOURS) -> DataFrame:
    """Linearly interpolate gaps of up to `max_gap_hours` in each sensor's hourly `pm25` series.

    New rows are flagged `filled`. Longer gaps cannot be estimated and are left entirely unfilled.
    """
    hour, value = col("clock_hour"), col("value")
    series = air_silver.select(
        "location_id", times.clock_hour_from_keys().alias("clock_hour"), value
    )
    block_window = Window.partitionBy("location_id", "block").orderBy(hour)
    hours_to_next = lead(hour).over(block_window) - hour
    step, steps = col("step"), col("steps")
    interpolated = value + (col("next_value") - value) * step / steps
    return (
        split_into_overlapping_blocks(
            series, hour, times.HOURS_PER_WEEK, 0, max_gap_hours + 1
        )
        .withColumn(
            "steps",
            when(hours_to_next <= max_gap_hours + 1, hours_to_next).otherwise(1),
        )
        .withColumn("next_value", lead(value).over(block_window))
        .filter("at_home")
        .withColumn("step", explode(sequence(lit(0), steps - 1)))
        .select(
            "location_id",
            times.hour_start(hour + step).alias("hour_start"),
            when(step > 0, interpolated).otherwise(value).alias("pm25"),
            (step > 0).alias("filled"),
        )
    )


def sensor_versions(air_silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's name and cell, one row per `version`.

    A version is valid until the next begins, regardless of reporting gaps. `change` describes how
    it differs from the previous one. Readings with a null name or incomplete cell are ignored.
    Versions are detected, numbered and linked in blocks because mobile sensors change every hour.
    """
    event_micros = unix_micros("measured_at_utc")
    named_readings = air_silver.filter(col("location_name").isNotNull())
    readings = named_readings.filter(
        geo.is_complete_cell(col("station_id"))
    ).withColumns({"start": event_micros, "end": event_micros, "readings": lit(1)})
    tracked_columns = ["location_name", "station_id"]
    intervals = merge_intervals(
        readings,
        ["location_id"],
        _UNBOUNDED_GAP,
        _WEEK_MICROS,
        {"readings": F.sum},
        tracked_columns,
    )
    intervals = materialize(intervals.withColumn("one", lit(1)))
    week = floor(col("start") / _WEEK_MICROS)
    numbered = with_running_total(intervals, "one", ["location_id"], "start", week)

    version = col("running_total")
    block_window = Window.partitionBy("location_id", "block").orderBy(version)
    renamed, moved = (
        col(name) != lag(name).over(block_window) for name in tracked_columns
    )
    change_type = (
        when(renamed & moved, "both").when(renamed, "renamed").when(moved, "moved")
    )
    return (
        split_into_overlapping_blocks(numbered, version, times.HOURS_PER_WEEK, 1, 1)
        .select(
            "location_id",
            version.cast("int").alias("version"),
            *tracked_columns,
            timestamp_micros("start").alias("valid_from"),
            timestamp_micros(lead("start").over(block_window)).alias("valid_to"),
            "readings",
            change_type.otherwise("first").alias("change"),
            "at_home",
        )
        .filter("at_home")
        .drop("at_home")
    )
