"""Queries for the individual cleaning steps and the full cleaning pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadair.functions import indices
from roadair.operators import cleansing, quality
from roadair.plans.rebuild import write_silver
from roadair.queries.dataset import Dataset
from roadair.schemas import CELL_HOUR_KEY, EXTRAS, SENSOR_HOUR_KEY
from roadair.session import new_work_dir
from roadair.sources import store

_READING_COLUMNS = ("location_id", "run_ts", "date_utc")
_SAMPLE_COLUMNS = ("station_id", "run_ts", "hour", "currentSpeed")


def flatten_air(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each raw reading's nested timestamp and coordinates into top-level columns."""
    return cleansing.flatten_air(Dataset(spark, folder)["air_records"])


def parse_air_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw reading's timestamp, returning null if the format is invalid."""
    readings = cleansing.parse_air(Dataset(spark, folder)["air_records"])
    return readings.select(*_READING_COLUMNS, "measured_at_utc")


def air_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings that have a sensor ID, a parseable timestamp and a value."""
    readings = cleansing.parse_air(Dataset(spark, folder)["air_records"])
    return cleansing.require_air_fields(readings).select(*_READING_COLUMNS, "value")


def pm25_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings with a value from 0 to 1000 µg/m³."""
    return cleansing.filter_pm25_range(flatten_air(spark, folder)).select(
        *_READING_COLUMNS, "value"
    )


def pm25_to_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Add the air quality index to each in-range reading."""
    return pm25_range_filter(spark, folder).withColumn(
        "aqi", indices.pm25_to_aqi(col("value"))
    )


def time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC date and hour of each valid reading."""
    return (
        Dataset(spark, folder).valid_air().select(*SENSOR_HOUR_KEY, "measured_at_utc")
    )


def air_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings deduplicated by sensor and hour, with their source run."""
    deduplicated = Dataset(spark, folder).air_values()
    return deduplicated.select(*SENSOR_HOUR_KEY, "measured_at_utc", "run_ts", "value")


def clean_air(spark: SparkSession, folder: str) -> DataFrame:
    """Write the air silver table (one valid reading per sensor and hour) and read it back."""
    table = store.air_silver_table(spark, new_work_dir(spark, "silver"))
    write_silver(
        Dataset(spark, folder).to_clean("air_records"), cleansing.clean_air, table
    )
    return table.read().drop("run_ts", EXTRAS)


def parse_traffic_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw traffic sample's timestamp and UTC date, returning null if invalid."""
    samples = cleansing.parse_traffic(Dataset(spark, folder)["traffic_records"])
    return samples.select("station_id", "run_ts", "captured_at", "date_key")


def traffic_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traffic samples that have a grid cell, an hour and a speed."""
    records = Dataset(spark, folder)["traffic_records"]
    return cleansing.require_traffic_fields(records).select(*_SAMPLE_COLUMNS)


def positive_speed_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traffic samples with a positive speed."""
    return cleansing.filter_positive_speed(
        Dataset(spark, folder)["traffic_records"]
    ).select(*_SAMPLE_COLUMNS)


def rush_hour_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each raw traffic sample falls in a rush hour."""
    flag = indices.is_rush_hour(col("hour")).alias("is_rush_hour")
    return Dataset(spark, folder)["traffic_records"].select(
        "station_id", "run_ts", "hour", flag
    )


def congestion_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid traffic sample with its congestion index and rush-hour flag."""
    samples = Dataset(spark, folder).valid_traffic()
    return samples.select(
        *_SAMPLE_COLUMNS, "freeFlowSpeed", "congestion_index", "is_rush_hour"
    )


def traffic_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traffic samples deduplicated by grid cell and hour, with their source run."""
    deduplicated = Dataset(spark, folder).traffic_speeds()
    return deduplicated.select(*CELL_HOUR_KEY, "captured_at", "run_ts", "currentSpeed")


def clean_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Write the traffic silver table (one valid sample per grid cell and hour) and read it back."""
    table = store.traffic_silver_table(spark, new_work_dir(spark, "silver"))
    write_silver(
        Dataset(spark, folder).to_clean("traffic_records"),
        cleansing.clean_traffic,
        table,
    )
    return table.read().drop("run_ts", EXTRAS)


def grid_cell_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each position's grid cell in both feeds and count mismatches with the landed cell."""
    dataset = Dataset(spark, folder)
    return quality.position_cells(dataset["air_records"], dataset["traffic_records"])
