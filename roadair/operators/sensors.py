"""Sensor quality metrics: completeness, uptime, agreement and calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    greatest,
    inline,
    lag,
    lit,
    log,
    map_from_entries,
    sequence,
    size,
    stddev_pop,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
)

from roadair.functions import geo, times
from roadair.functions.numeric import pearson
from roadair.operators.frames import skew_join, with_group_aggregates
from roadair.operators.spells import merge_intervals
from roadair.schemas import CELL_HOUR_KEY
from roadair.session import materialize

# A reporting gap of at least this many hours counts as an outage.
OUTAGE_HOURS = 3

# To limit skew, dense cells are compared in slices of about this many sensors, one per task.
SENSORS_PER_SLICE = 128


def sensor_completeness(air_silver: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute completeness per sensor, including sites with no readings and unlisted sensors.

    Gaps are computed within each week first, then between a sensor's weeks.
    """
    hour = col("clock_hour")
    week_window = Window.partitionBy("location_id", "week").orderBy(hour)
    sensor_window = Window.partitionBy("location_id").orderBy("week")
    gap_before_week = col("first") - lag("last").over(sensor_window) - 1
    reporting_stats = (
        air_silver.select(
            "location_id", times.clock_hour_from_keys().alias("clock_hour")
        )
        .withColumn("week", floor(hour / times.HOURS_PER_WEEK))
        .withColumn("gap", hour - lag(hour).over(week_window) - 1)
        .groupBy("location_id", "week")
        .agg(
            count("*").alias("hours"),
            F.min(hour).alias("first"),
            F.max(hour).alias("last"),
            F.max("gap").alias("gap"),
        )
        .withColumn("gap", greatest("gap", gap_before_week, lit(0)))
        .groupBy("location_id")
        .agg(
            F.sum("hours").alias("hours"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("gap").alias("longest_gap_hours"),
        )
    )
    listed_sites = sites.select(col("id").cast("string").alias("location_id"), "id")
    return reporting_stats.join(listed_sites, "location_id", "full").select(
        "location_id",
        col("id").isNotNull().alias("listed"),
        coalesce("hours", lit(0)).alias("hours_reported"),
        times.hour_start(col("first")).alias("first_hour"),
        times.hour_start(col("last")).alias("last_hour"),
        (col("hours") / (col("last") - col("first") + 1)).alias("completeness"),
        "longest_gap_hours",
    )


def colocated_agreement(
    air_silver: DataFrame,
    least_hours: int = 24,
    sensors_per_slice: int = SENSORS_PER_SLICE,
) -> DataFrame:
    """Compare the sensors that shared a cell for at least `least_hours`, one row per pair.

    The self-join is on cell and day, with each sensor's 24 hourly values in one row. Sensors with
    no peers or too few colocated hours are filtered out first. Dense cells are split across tasks.
    """
    cell_day_key = ["station_id", "date_key"]
    values_by_hour = map_from_entries(collect_list(struct("hour", "value")))
    hours_of_day = sequence(lit(0), lit(23))
    hourly_values = transform(
        hours_of_day, lambda hour: try_element_at("by_hour", hour)
    )
    sensor_days = (
        air_silver.groupBy(*cell_day_key, "location_id")
        .agg(values_by_hour.alias("by_hour"))
        .transform(materialize)
        .filter(geo.is_complete_cell(col("station_id")))
    )
    colocated = with_group_aggregates(
        sensor_days, cell_day_key, {"crowd": count("*")}, spread_by=["location_id"]
    ).filter(col("crowd") > 1)
    eligible = with_group_aggregates(
        materialize(colocated),
        ["location_id"],
        {"hours": F.sum(size("by_hour"))},
        cell_day_key,
    ).filter(col("hours") >= least_hours)

    eligible = materialize(eligible.select(*cell_day_key, "location_id", hourly_values))
    left, right = (
        eligible.toDF(*cell_day_key, f"location_{side}", side) for side in "ab"
    )
    difference = col("a") - col("b")
    return (
        skew_join(left, right, cell_day_key, ["location_a"], sensors_per_slice)
        .filter(col("location_a") < col("location_b"))
        .select("location_a", "location_b", inline(arrays_zip("a", "b")))
        .filter(difference.isNotNull())
        .groupBy("location_a", "location_b")
        .agg(
            count("*").alias("shared_hours"),
            avg(difference).alias("mean_difference"),
            avg(F.abs(difference)).alias("mean_abs_difference"),
            pearson(col("a"), col("b")).alias("correlation"),
        )
        .filter(col("shared_hours") >= least_hours)
    )


def agreement_with_cell(air_silver: DataFrame, least_hours: int = 24) -> DataFrame:
    """Compare each sensor with the mean of the other sensors in the same cell and hour.

    Like `colocated_agreement`, this detects biased sensors, but it runs in linear time and returns
    one row per sensor regardless of how many share a cell.
    """
    value = col("value")
    readings = air_silver.filter(geo.is_complete_cell(col("station_id")))
    with_peer_stats = with_group_aggregates(
        materialize(readings.select("location_id", *CELL_HOUR_KEY, value)),
        CELL_HOUR_KEY,
        {"peers": count("*") - 1, "total": F.sum(value)},
        spread_by=["location_id"],
    )
    peer_mean = (col("total") - value) / col("peers")
    return (
        with_peer_stats.filter(col("peers") > 0)
        .groupBy("location_id")
        .agg(
            count("*").alias("shared_hours"),
            avg("peers").alias("mean_peers"),
            avg(value - peer_mean).alias("mean_difference"),
            avg(F.abs(value - peer_mean)).alias("mean_abs_difference"),
            pearson(value, peer_mean).alias("correlation"),
        )
        .filter(col("shared_hours") >= least_hours)
    )


def calibration_factors(
    air_silver: DataFrame, least_peers: int = 3, least_hours: int = 24
) -> DataFrame:
    """Compute each sensor's calibration factor relative to the other sensors in its city.

    Each hourly reading is compared with the leave-one-out geometric mean of its peers.
    `scatter` is the geometric standard deviation of those ratios. A value near 1 indicates a
    constant multiplicative bias; a much higher one indicates different local air conditions.
    """
    log_value = col("level")
    readings = air_silver.filter(col("city").isNotNull() & (col("value") > 0)).select(
        "location_id", "city", "date_key", "hour", log("value").alias("level")
    )
    with_peer_stats = with_group_aggregates(
        materialize(readings),
        ["city", "date_key", "hour"],
        {"peers": count("*") - 1, "total": F.sum(log_value)},
        spread_by=["location_id"],
    )
    log_ratio = (col("total") - log_value) / col("peers") - log_value
    return (
        with_peer_stats.filter(col("peers") >= least_peers)
        .groupBy("location_id")
        .agg(
            count("*").alias("hours"),
            exp(avg(log_ratio)).alias("factor"),
            exp(stddev_pop(log_ratio)).alias("scatter"),
        )
        .filter(col("hours") >= least_hours)
    )


def aggregate_reporting_hours(reading_times: DataFrame) -> DataFrame:
    """Aggregate distinct reading times into hourly `first_seen`, `last_seen` and `readings`."""
    measured_at = col("measured_at_utc")
    return reading_times.groupBy(
        "location_id", "date_key", times.utc_hour(measured_at)
    ).agg(
        F.min(measured_at).alias("first_seen"),
        F.max(measured_at).alias("last_seen"),
        count("*").alias("readings"),
    )


def uptime_intervals(
    periods: DataFrame, keys: tuple[str, ...] = ("location_id",)
) -> DataFrame:
    """Merge reporting periods into uptime intervals, starting a new one after each outage."""
    intervals = merge_intervals(
        periods.withColumns(
            {"start": unix_micros("first_seen"), "end": unix_micros("last_seen")}
        ),
        keys,
        max_gap=OUTAGE_HOURS * times.MICROS_PER_HOUR - 1,
        block_size=times.HOURS_PER_WEEK * times.MICROS_PER_HOUR,
        totals={"readings": F.sum},
    )
    return intervals.select(
        *keys,
        timestamp_micros("start").alias("first_seen"),
        timestamp_micros("end").alias("last_seen"),
        "readings",
    )
