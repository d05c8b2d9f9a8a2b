"""Air quality analytics: city summaries, time series and spatiotemporal pollution events."""

from __future__ import annotations

from itertools import pairwise, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping,
    lit,
    struct,
    weekday,
    xxhash64,
)

from roadair.functions import geo, times
from roadair.functions.indices import POLLUTED_AQI_THRESHOLD
from roadair.operators.components import connected_components
from roadair.operators.frames import (
    split_into_overlapping_blocks,
    with_column_no_pushdown,
)
from roadair.operators.quantiles import approximate_quantiles
from roadair.operators.spells import merge_intervals
from roadair.schemas import SENSOR_HOUR_KEY
from roadair.session import materialize

AQI_BAND_EDGES = (50, 100, 150, 200)
PM25_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# The World Health Organization's guideline for the 24-hour mean, in micrograms per cubic metre.
DAILY_PM25_GUIDELINE = 15.0

# Side length, in cells and hours, of the tiles that co-locate neighbouring hotspots in one task.
_TILE_SIZE = 64


def city_daily_rollup(air_silver: DataFrame) -> DataFrame:
    """Roll up air quality and hours per AQI band by city and day, by city, and overall.

    Readings are pre-aggregated to sensor-days to shrink the input to the rollup and distinct count.
    """
    aqi = col("aqi")
    edges = (float("-inf"), *AQI_BAND_EDGES)
    bands = {
        f"hours_to_{high}": (aqi > low) & (aqi <= high) for low, high in pairwise(edges)
    }
    bands[f"hours_above_{edges[-1]}"] = aqi > edges[-1]
    sensor_days = air_silver.groupBy("city", "date_key", "location_id").agg(
        count("*").alias("hours"),
        F.sum("value").alias("pm25"),
        F.max(aqi).alias("max_aqi"),
        *(count_if(in_band).alias(name) for name, in_band in bands.items()),
    )
    level = lit(["day", "city", "total"])[grouping("city") + grouping("date_key")]
    rolled_up = sensor_days.rollup("city", "date_key").agg(
        level.alias("level"),
        count_distinct("location_id").alias("sensors"),
        (F.sum("pm25") / F.sum("hours")).alias("avg_pm25"),
        F.max("max_aqi").alias("max_aqi"),
        *(F.sum(name).alias(name) for name in bands),
    )
    return rolled_up.select(
        "level", "city", "date_key", "sensors", "avg_pm25", "max_aqi", *bands
    )


def city_pm25_percentiles(valid_readings: DataFrame) -> DataFrame:
    """Return the approximate median and upper percentiles of PM2.5 for each city."""
    return valid_readings.groupBy("city").agg(
        count("*").alias("readings"),
        *approximate_quantiles(col("value"), PM25_PERCENTILES),
        F.max("value").alias("max_pm25"),
    )


def guideline_exceedances(
    air_silver: DataFrame,
    daily_limit: float = DAILY_PM25_GUIDELINE,
    min_hours: int = 18,
) -> DataFrame:
    """Count each sensor's days with at least `min_hours` of data and mean PM2.5 over the limit."""
    sensor_days = air_silver.groupBy("location_id", "date_key").agg(
        count("*").alias("hours"), F.round(avg("value"), 6).alias("pm25")
    )
    worst_day = F.max(struct("pm25", "date_key"))
    return (
        sensor_days.filter(col("hours") >= min_hours)
        .groupBy("location_id")
        .agg(
            count("*").alias("covered_days"),
            count_if(col("pm25") > daily_limit).alias("days_above"),
            worst_day["date_key"].alias("worst_day"),
            worst_day["pm25"].alias("worst_pm25"),
        )
    )


def local_time_profile(valid_readings: DataFrame) -> DataFrame:
    """Average PM2.5 by city, weekday or weekend, and local hour, weighting sensor-hours equally."""
    local_time = col("local_time")
    return (
        with_column_no_pushdown(
            valid_readings, "local_time", times.parse_wall_clock(col("date_local"))
        )
        .filter(local_time.isNotNull())
        .groupBy(
            "city",
            "location_id",
            times.utc_date(local_time).alias("local_date"),
            times.utc_hour(local_time).alias("local_hour"),
        )
        .agg(avg("value").alias("pm25"))
        .groupBy("city", (weekday("local_date") >= 5).alias("is_weekend"), "local_hour")
        .agg(count("*").alias("sensor_hours"), avg("pm25").alias("avg_pm25"))
    )


def rolling_pm25(air_silver: DataFrame, hours: int = 24) -> DataFrame:
    """Compute each sensor's rolling mean and peak PM2.5 over `hours`, current hour included."""
    readings = air_silver.select(
        *SENSOR_HOUR_KEY, "value", times.clock_hour_from_keys().alias("clock_hour")
    )
    blocks = split_into_overlapping_blocks(
        readings, col("clock_hour"), 14 * hours, look_back=hours - 1
    )
    window = (
        Window.partitionBy("location_id", "block")
        .orderBy("clock_hour")
        .rangeBetween(1 - hours, 0)
    )
    return (
        blocks.select(
            *SENSOR_HOUR_KEY,
            "at_home",
            count("*").over(window).alias("hours_present"),
            avg("value").over(window).alias("mean_pm25"),
            F.max("value").over(window).alias("peak_pm25"),
        )
        .filter("at_home")
        .drop("at_home")
    )


def pollution_episodes(
    air_silver: DataFrame, aqi_threshold: float = POLLUTED_AQI_THRESHOLD
) -> DataFrame:
    """Merge each sensor's consecutive polluted hours into episodes with a duration and peak AQI."""
    polluted_hours = air_silver.filter(col("aqi") > aqi_threshold).select(
        "location_id",
        times.clock_hour_from_keys().alias("start"),
        times.clock_hour_from_keys().alias("end"),
        col("aqi").alias("peak_aqi"),
        "value",
    )
    episodes = merge_intervals(
        polluted_hours,
        ["location_id"],
        max_gap=1,
        block_size=times.HOURS_PER_WEEK,
        totals={"peak_aqi": F.max, "value": F.sum},
    )
    duration_hours = col("end") - col("start") + 1
    return episodes.select(
        "location_id",
        times.hour_start(col("start")).alias("first_hour"),
        times.hour_start(col("end")).alias("last_hour"),
        duration_hours.alias("hours"),
        "peak_aqi",
        (col("value") / duration_hours).alias("mean_pm25"),
    )


def hotspot_events(
    air_hourly: DataFrame, aqi_threshold: float = POLLUTED_AQI_THRESHOLD
) -> DataFrame:
    """Find events as connected components of polluted cell-hours adjacent in space or time."""
    axes = ["row", "column", "clock_hour"]
    cell = col("station_id")
    polluted = air_hourly.filter(
        (col("max_aqi") > aqi_threshold) & geo.is_complete_cell(cell)
    )
    hotspots = materialize(
        polluted.withColumns(
            dict(
                zip(axes, [*geo.cell_grid_indices(cell), times.clock_hour_from_keys()])
            )
        )
        .withColumn("node", concat_ws("@", cell, "clock_hour"))
        .select("node", "station_id", "max_aqi", *axes)
    )

    # Adjacency is symmetric, so match each hotspot against itself and 13 of its 26 neighbours.
    offsets = [
        list(offset) for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
    ]
    neighbours = hotspots.withColumn("step", explode(lit(offsets))).select(
        col("node").alias("a"),
        *((col(axis) + col("step")[i]).alias(axis) for i, axis in enumerate(axes)),
    )
    edges = (
        neighbours.join(hotspots.select(col("node").alias("b"), *axes), axes)
        .withColumn("tile", xxhash64(*(floor(col(axis) / _TILE_SIZE) for axis in axes)))
        .select("a", "b", "tile")
        .hint("rebalance", "tile")
        .sortWithinPartitions("tile")
    )

    origin = F.min(struct("first_hour", "station_id"))
    return (
        hotspots.join(connected_components(edges), "node")
        .groupBy("component", "station_id")
        .agg(
            F.min("clock_hour").alias("first_hour"),
            F.max("clock_hour").alias("last_hour"),
            count("*").alias("hours"),
            F.max("max_aqi").alias("peak_aqi"),
        )
        .groupBy("component")
        .agg(
            times.hour_start(origin["first_hour"]).alias("first_hour"),
            origin["station_id"].alias("origin_cell"),
            times.hour_start(F.max("last_hour")).alias("last_hour"),
            count("*").alias("cells"),
            F.sum("hours").alias("cell_hours"),
            F.max("peak_aqi").alias("peak_aqi"),
        )
        .drop("component")
    )
