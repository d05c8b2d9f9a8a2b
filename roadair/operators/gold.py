"""Silver to gold: aggregate both feeds by grid cell and hour, then join them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, broadcast, count, lit

from roadair.operators.cleansing import (
    DEFAULT_RULES,
    CleaningRules,
    clean_air_values,
    clean_traffic_speeds,
)
from roadair.operators.frames import apply_with_daily_partitioning
from roadair.schemas import CELL_HOUR_KEY
from roadair.session import materialize

# Maximum number of cell keys to broadcast.
MAX_BROADCAST_CELLS = 1_000_000


def air_hourly(readings: DataFrame) -> DataFrame:
    """Aggregate air quality by cell and hour. `avg_aqi` is the mean AQI, not AQI of the mean."""
    return readings.groupBy(*CELL_HOUR_KEY).agg(
        avg("aqi").alias("avg_aqi"),
        avg("value").alias("avg_pm25"),
        F.max("aqi").alias("max_aqi"),
        count("*").alias("sensor_readings"),
    )


def traffic_hourly(samples: DataFrame) -> DataFrame:
    """Aggregate traffic by cell and hour, from silver or from all valid samples."""
    return samples.groupBy(*CELL_HOUR_KEY).agg(
        avg("currentSpeed").alias("avg_speed_kmph"),
        avg("congestion_index").alias("avg_congestion_index"),
        bool_or("is_rush_hour").alias("is_rush_hour"),
        count("*").alias("traffic_samples"),
    )


def join_hourly(hourly_air: DataFrame, traffic_silver: DataFrame) -> DataFrame:
    """Build gold from `air_hourly` rows. The join is one-to-one, so it cannot be skewed."""
    return hourly_air.join(traffic_hourly(traffic_silver), CELL_HOUR_KEY)


def join_feeds(air_silver: DataFrame, traffic_silver: DataFrame) -> DataFrame:
    """Build gold from the cell-hours present in both silver tables."""
    return join_hourly(air_hourly(air_silver), traffic_silver)


def join_stored_feeds(
    air_silver: DataFrame,
    traffic_silver: DataFrame,
    max_broadcast_cells: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Run `join_feeds` with smaller shuffles on stored tables, whose cell keys are cheap to scan.

    A cell present in only one feed cannot appear in gold. If the feeds share at most
    `max_broadcast_cells` cells, a broadcast semi-join drops its rows before the shuffle.
    Otherwise the inner join drops them.
    """
    feeds = [air_silver, traffic_silver]
    air_cells, traffic_cells = (
        feed.select("station_id", lit(side).alias("side"))
        for side, feed in enumerate(feeds)
    )
    in_both = (F.min("side") != F.max("side")).alias("in_both")
    cells = air_cells.union(traffic_cells).groupBy("station_id").agg(in_both)
    shared_cells = materialize(cells.filter("in_both").select("station_id"))
    if shared_cells.count() <= max_broadcast_cells:
        feeds = [
            feed.join(broadcast(shared_cells), "station_id", "left_semi")
            for feed in feeds
        ]
    return apply_with_daily_partitioning(join_feeds, *feeds)


def build_gold_from_records(
    air_records: DataFrame,
    traffic_records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build gold directly from raw records, in three shuffles and without storing silver."""
    return join_feeds(
        clean_air_values(air_records, rules),
        clean_traffic_speeds(traffic_records, rules),
    )
