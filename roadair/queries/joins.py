"""Join air quality and traffic data by cell and hour, by timestamp and by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadair.operators import cleansing, faults, gold, proximity
from roadair.queries.dataset import Dataset
from roadair.sources.store import read_gold


def air_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate air quality by cell and hour, including cells without traffic data."""
    return Dataset(spark, folder).air_hourly()


def traffic_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic by cell and hour using all valid samples, not just those in silver."""
    return gold.traffic_hourly(
        cleansing.parse_traffic(Dataset(spark, folder).valid_traffic())
    )


def air_traffic_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join both feeds by cell and hour, write the gold table and read it back."""
    return read_gold(spark, Dataset(spark, folder).store_gold())


def air_traffic_join_rekeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold with consistent cell keys, recovering matches lost to rounding differences."""
    return Dataset(spark, folder).gold(cleansing.CleaningRules(rekey_traffic=True))


def gold_without_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, excluding readings flagged as stuck, spiking or drifting."""
    dataset = Dataset(spark, folder)
    fault_free_df = faults.flag_faults(dataset.air_silver()).filter("fault IS NULL")
    return gold.join_feeds(fault_free_df, dataset.traffic_speeds())


def air_traffic_asof(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each clean reading to its cell's latest traffic sample (three-hour lookback)."""
    dataset = Dataset(spark, folder)
    air_cols = ("location_id", "measured_at_utc", "station_id", "aqi")
    return proximity.asof_join_traffic(
        dataset.air_values().select(*air_cols), dataset.traffic_speeds()
    )


def sensor_nearest_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's nearest traffic sampling point within 2 km, regardless of cell."""
    dataset = Dataset(spark, folder)
    return proximity.sensor_nearest_probe(dataset.air_values(), dataset.valid_traffic())


def roadside_pm25_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate PM2.5 at each traffic sampling point from sensors within 2 km."""
    dataset = Dataset(spark, folder)
    return proximity.interpolate_pm25(dataset.air_values(), dataset.traffic_speeds())
