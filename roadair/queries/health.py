"""Queries for feed data quality and sensor health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadair.models.features import is_held_out
from roadair.operators import cleansing, faults, quality, sensors, series
from roadair.plans import quarantine
from roadair.queries.dataset import Dataset
from roadair.session import new_work_dir
from roadair.sources.store import overwrite_table


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows retained and dropped at each stage, from the raw feeds to the training set."""
    data = Dataset(spark, folder)
    return quality.row_audit(*data.feeds_to_clean(), is_held_out())


def air_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid air readings and return them with their rejection reasons."""
    records = Dataset(spark, folder)["air_records"]
    quarantined = quarantine.quarantine_air(records, new_work_dir(spark, "quarantine"))
    columns = ("location_id", "run_ts", "date_utc", "value", "reason")
    return cleansing.flatten_air(quarantined).select(*columns)


def traffic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid or suspect traffic samples and return them with their reasons."""
    records = Dataset(spark, folder)["traffic_records"]
    quarantined = quarantine.quarantine_traffic(
        records, new_work_dir(spark, "quarantine")
    )
    columns = (
        "station_id",
        "run_ts",
        "hour",
        "captured_at",
        "currentSpeed",
        "freeFlowSpeed",
    )
    return quarantined.select(*columns, "reason", "rejected")


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched, air-only and traffic-only hours in the gold join per grid cell and day."""
    data = Dataset(spark, folder)
    return quality.join_coverage(
        data.air_values(), cleansing.parse_traffic(data.valid_traffic())
    )


def sensor_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report completeness per sensor, including sites with no readings and unlisted sensors."""
    data = Dataset(spark, folder)
    return sensors.sensor_completeness(data.air_values(), data["sites"])


def reading_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings whose value changed between overlapping runs."""
    return quality.reading_revisions(Dataset(spark, folder).valid_air())


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the arrival delays and refetch counts of readings to tune the lookback window."""
    return quality.arrival_delay_profile(Dataset(spark, folder).valid_air())


def daily_distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sensor, grid cell and reading counts per day and overall."""
    return quality.daily_distinct_counts(Dataset(spark, folder).valid_air())


def colocated_sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sensors in the same grid cell pairwise to detect bias."""
    return sensors.colocated_agreement(Dataset(spark, folder).air_values())


def cell_sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sensor with the mean of its grid cell peers, avoiding pairwise comparisons."""
    return sensors.agreement_with_cell(Dataset(spark, folder).air_values())


def sensor_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each sensor's name and grid cell."""
    versions = series.sensor_versions(Dataset(spark, folder).air_silver())
    return overwrite_table(versions, new_work_dir(spark, "history"), "sensor_history")


def sensor_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's calibration factor relative to the other sensors in its city."""
    return sensors.calibration_factors(Dataset(spark, folder).air_silver())


def sensor_fault_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned readings flagged as stuck, spiking or drifting against the sensor baseline."""
    flagged = faults.flag_faults(Dataset(spark, folder).air_silver())
    return flagged.filter(col("fault").isNotNull())
