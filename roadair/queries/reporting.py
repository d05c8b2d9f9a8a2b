"""Reports and chart data on the relationship between traffic and air quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadair.operators import reports
from roadair.plans.analysis import analyse
from roadair.queries.dataset import Dataset
from roadair.session import materialize
from roadair.sources import filesystem


def rush_hour_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Is the air worse at rush hour? Mean AQI and congestion in and outside it."""
    return reports.rush_hour_comparison(Dataset(spark, folder).gold())


def worst_pollution_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hours of the day by mean AQI."""
    return reports.worst_pollution_hours(Dataset(spark, folder).gold())


def gold_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 20 gold rows ordered by cell, date and hour."""
    return reports.gold_preview(Dataset(spark, folder).gold())


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean AQI and congestion by hour of day."""
    return reports.hourly_profile(Dataset(spark, folder).gold())


def rush_hour_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Return labelled mean AQI values for the rush-hour bar chart."""
    return reports.rush_hour_labelled(Dataset(spark, folder).gold())


def describe_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for numeric gold columns, with exact quartiles."""
    return reports.describe(materialize(Dataset(spark, folder).gold()))


def describe_gold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-pass summary statistics for numeric gold columns, with approximate quartiles."""
    return reports.describe(Dataset(spark, folder).gold(), exact=False)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations among AQI, PM2.5, speed, congestion and hour."""
    return reports.correlation_matrix(Dataset(spark, folder).gold(), null_free=True)


def congestion_aqi_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2D histogram of congestion and AQI for rush and non-rush hours."""
    return reports.congestion_aqi_density(Dataset(spark, folder).gold())


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample 500 rush-hour and 500 non-rush-hour gold rows for a scatter plot."""
    return reports.scatter_sample(Dataset(spark, folder).gold())


def worst_cells_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten cells by mean AQI, with their mean congestion."""
    return reports.worst_cells_per_day(Dataset(spark, folder).gold())


def cell_traffic_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the congestion-AQI correlation and rush-hour AQI uplift for each cell."""
    return reports.cell_traffic_effect(Dataset(spark, folder).gold())


def controlled_congestion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the regression slope of AQI on congestion, controlling for cell and hour."""
    return reports.controlled_congestion_effect(Dataset(spark, folder).gold())


def lagged_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate congestion with AQI at lags of -6 to +6 hours (positive means AQI is later)."""
    dataset = Dataset(spark, folder)
    return reports.lagged_correlation(dataset.air_hourly(), dataset.traffic_speeds())


def gold_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary, all chart data and the model, and return a manifest of the outputs."""
    gold_dir = Dataset(spark, folder).store_gold()
    analysis_dir = filesystem.join(gold_dir, "analysis")
    model_dir = filesystem.join(gold_dir, "model")
    return analyse(
        spark, gold_folder=gold_dir, output=analysis_dir, model_folder=model_dir
    )
