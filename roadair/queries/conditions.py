"""Queries for air quality and road conditions, each based on a single feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadair.operators import cleansing, pollution, roads, series
from roadair.queries.dataset import Dataset


def city_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up air quality and hours per AQI band by city and day, with city and grand totals."""
    return pollution.city_daily_rollup(Dataset(spark, folder).air_silver())


def city_pm25_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median, 90th and 98th percentiles of PM2.5 per city."""
    return pollution.city_pm25_percentiles(Dataset(spark, folder).valid_air())


def guideline_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sensor's days with enough coverage and mean PM2.5 above the health guideline."""
    pm25_records = (
        Dataset(spark, folder).to_clean("air_records").filter("parameter = 'pm25'")
    )
    return pollution.guideline_exceedances(cleansing.clean_air_values(pm25_records))


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly PM2.5 per sensor, with gaps of up to three hours interpolated and flagged."""
    return series.fill_gaps(Dataset(spark, folder).air_values())


def local_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean PM2.5 by city and local hour, separately for weekdays and weekends."""
    return pollution.local_time_profile(Dataset(spark, folder).valid_air())


def rolling_24h_pm25(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling 24-hour mean and maximum PM2.5 per sensor."""
    return pollution.rolling_pm25(Dataset(spark, folder).air_values())


def pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each sensor's consecutive hours with an AQI above 100 into episodes."""
    return pollution.pollution_episodes(Dataset(spark, folder).air_values())


def pollution_hotspot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Group pollution hotspots in adjacent grid cells and hours into events."""
    return pollution.hotspot_events(Dataset(spark, folder).air_hourly())


def travel_time_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean delay and median and p95 travel time ratios by grid cell and rush-hour flag."""
    return roads.travel_time_reliability(Dataset(spark, folder).valid_traffic())


def road_closure_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which sampled roads were reported closed."""
    return roads.closure_intervals(Dataset(spark, folder)["traffic_records"])


def congested_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Group congested road segments into connected corridors."""
    return roads.congested_corridors(Dataset(spark, folder)["road_segments"])
