"""Detect sensor faults that pass the range check: stuck values, spikes and drift.

Pollution and sensor errors are both multiplicative, so readings are compared on a log scale. Each
sensor's history gives two baselines: its typical hour-to-hour change (*step*) and its typical
*offset* from the city median. Smoke that also affects neighbouring sensors does not change the
offset, and a constant bias is part of the baseline, so neither is flagged. All statistics are
medians, which are robust to the faults themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    lower,
    percentile,
    percentile_approx,
    signum,
    trim,
    unix_date,
    when,
)

from roadair.functions import times
from roadair.operators.frames import (
    apply_with_daily_partitioning,
    first_matching_reason,
    split_into_overlapping_blocks,
    with_group_aggregates,
)
from roadair.session import materialize

_READING_COLUMNS = (
    "location_id",
    "measured_at_utc",
    "station_id",
    "date_key",
    "hour",
    "value",
    "aqi",
)


@dataclass(frozen=True)
class FaultRules:
    """Thresholds for sensor fault detection.

    Attributes:
        stuck_readings: minimum readings within `stuck_hours`, all identical, to flag as stuck.
        spike_steps: spike threshold, up or down from adjacent hours, in baseline steps.
        spike_factor: minimum factor by which a spike must also differ from adjacent hours.
        drift_factor: factor by which the offset must shift on two consecutive days to flag drift.
        history_days: days of history used to compute the baselines.
        least_sensors: minimum sensors per city and hour to compute the city median.
        least_daily_readings: minimum readings per day to compute the daily offset.
    """

    stuck_readings: int = 6
    stuck_hours: int = 8
    spike_steps: float = 6.0
    spike_factor: float = 2.5
    drift_factor: float = 1.4
    history_days: int = 28
    least_sensors: int = 4
    least_daily_readings: int = 8


def flag_faults(air_silver: DataFrame, rules: FaultRules = FaultRules()) -> DataFrame:
    """Label each reading with its `fault` ('stuck', 'spike', 'drift' or null).

    `expected_pm25` is the city median adjusted by the sensor's baseline offset. For a sensor
    without neighbours it is null and drift cannot be detected, but other faults still are.
    """
    features_df = _with_temporal_features(_with_city_median(air_silver, rules), rules)
    readings = materialize(_with_day_medians(features_df, rules))
    baselines_df = _compute_daily_baselines(readings, rules)
    joined_df = readings.drop("day_step", "day_offset").join(
        baselines_df, ["location_id", "date_key"]
    )

    spike_threshold = greatest(
        rules.spike_steps * col("usual_step"), lit(math.log(rules.spike_factor))
    )
    expected = col("city_level") + coalesce("usual_offset", "day_offset", lit(0.0))
    # A spike must also deviate from the neighbours or, if there are none, from both adjacent hours.
    deviates_from_neighbours = (
        signum("jump") * (_log_pm25() - expected) > spike_threshold
    )
    is_confirmed = coalesce(deviates_from_neighbours, col("enclosed"))
    fault = first_matching_reason(
        {
            "stuck": col("stuck"),
            "spike": (F.abs("jump") > spike_threshold) & is_confirmed,
            "drift": col("drifting"),
        }
    )
    return joined_df.select(
        *_READING_COLUMNS, expm1(expected).alias("expected_pm25"), fault.alias("fault")
    )


def _log_pm25() -> Column:
    """Return `log1p` of the reading, which is cheaper to recompute than to shuffle."""
    return log1p("value")


def _with_city_median(air_silver: DataFrame, rules: FaultRules) -> DataFrame:
    """Add `city_level`, the median log reading for each city and hour."""
    readings = air_silver.select(*_READING_COLUMNS, lower(trim("city")).alias("city"))
    # Average the percentiles either side of 0.5 to get the true median of an even sensor count.
    quantiles = percentile_approx(_log_pm25(), [0.499, 0.501])
    city_median = when(
        count("city") >= rules.least_sensors, (quantiles[0] + quantiles[1]) / 2
    )
    group_keys = ["city", "date_key", "hour"]
    return apply_with_daily_partitioning(
        lambda df: with_group_aggregates(
            df, group_keys, {"city_level": city_median}, ["location_id"]
        ),
        materialize(readings),
    )


def _with_temporal_features(readings: DataFrame, rules: FaultRules) -> DataFrame:
    """Add the `stuck` flag and the lag/lead features used for spike detection.

    `step` is the absolute change from the previous reading, `jump` is the signed distance outside
    the range of the adjacent readings, and `enclosed` is true if both of those exist.
    """
    overlap_hours = max(2, rules.stuck_hours - 1)
    level, hour = col("level"), col("clock_hour")
    blocks_df = split_into_overlapping_blocks(
        readings,
        times.clock_hour_from_keys(),
        times.HOURS_PER_WEEK,
        overlap_hours,
        overlap_hours,
    )
    window = Window.partitionBy("location_id", "block").orderBy(hour)
    trailing_window = window.rangeBetween(1 - rules.stuck_hours, 0)
    is_flat = (count("*").over(trailing_window) >= rules.stuck_readings) & (
        F.min(level).over(trailing_window) == F.max(level).over(trailing_window)
    )
    prev_level = when(hour - lag(hour).over(window) <= 2, lag(level).over(window))
    next_level = when(lead(hour).over(window) - hour <= 2, lead(level).over(window))
    diff_from_max = level - greatest(prev_level, next_level)
    diff_from_min = level - least(prev_level, next_level)
    jump = when(diff_from_max > 0, diff_from_max).when(diff_from_min < 0, diff_from_min)
    has_prev_and_next = prev_level.isNotNull() & next_level.isNotNull()
    return (
        blocks_df.repartition("location_id", "block")
        .withColumns({"level": _log_pm25(), "clock_hour": times.clock_hour_from_keys()})
        .withColumns(
            {
                "flat": is_flat,
                "step": F.abs(level - prev_level),
                "jump": jump,
                "enclosed": has_prev_and_next,
            }
        )
        .withColumn(
            "stuck", bool_or("flat").over(window.rangeBetween(0, rules.stuck_hours - 1))
        )
        .filter("at_home")
        .drop("at_home", "flat", "city", "clock_hour", "level")
    )


def _with_day_medians(readings: DataFrame, rules: FaultRules) -> DataFrame:
    """Add `day_step` and `day_offset`. Each day is within one `block`, so no shuffle is needed."""
    day_window = Window.partitionBy("location_id", "block", "date_key")
    not_stuck = ~col("stuck")
    offset = when(not_stuck, _log_pm25() - col("city_level"))
    has_enough_readings = count(offset).over(day_window) >= rules.least_daily_readings
    medians = {
        "day_step": percentile(when(not_stuck, col("step")), 0.5).over(day_window),
        "day_offset": when(
            has_enough_readings, percentile(offset, 0.5).over(day_window)
        ),
    }
    return readings.withColumns(medians).drop("block", "step")


def _compute_daily_baselines(readings: DataFrame, rules: FaultRules) -> DataFrame:
    """Compute `usual_step`, `usual_offset`, `day_offset` and `drifting` per sensor and day."""
    daily_df = readings.groupBy("location_id", "date_key").agg(
        *(F.max(name).alias(name) for name in ("day_step", "day_offset"))
    )

    # There is only one row per sensor and day here, so the window partitions stay small.
    window = Window.partitionBy("location_id").orderBy("day")
    centred_window = window.rangeBetween(-rules.history_days, rules.history_days)
    trailing_window = window.rangeBetween(-rules.history_days, -2)
    shift = col("day_offset") - col("usual_offset")
    direction = when(F.abs(shift) > math.log(rules.drift_factor), signum(shift))
    adjacent_directions = (
        F.max("direction").over(window.rangeBetween(i, i)) for i in (-1, 1)
    )
    is_sustained = col("direction").isin(*adjacent_directions)
    return (
        daily_df.withColumn("day", unix_date("date_key"))
        .withColumns(
            {
                "usual_step": percentile("day_step", 0.5).over(centred_window),
                "usual_offset": percentile("day_offset", 0.5).over(trailing_window),
            }
        )
        .withColumn("direction", direction)
        .withColumn("drifting", is_sustained)
    )
