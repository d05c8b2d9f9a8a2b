"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadair.models.features import model_features, with_split
from roadair.plans.training import fit_and_save
from roadair.queries.dataset import Dataset
from roadair.schemas import EXTRAS
from roadair.session import new_work_dir
from roadair.sources import filesystem, store
from roadair.sources.inputs import stream_balanced_input
from roadair.sources.landing import select_archive_files
from roadair.streaming import monitors, tables


def stream_landing_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update silver and gold from landing files and return the gold table."""
    warehouse_dir = new_work_dir(spark, "warehouse")
    warehouse = store.Warehouse.at(spark, silver=warehouse_dir, gold=warehouse_dir)
    files_df = select_archive_files(Dataset(spark, folder).stream("landing_files"))
    checkpoint_dir = filesystem.join(warehouse_dir, "checkpoint")
    tables.maintain_warehouse(files_df, warehouse, checkpoint_dir).awaitTermination()
    return warehouse.gold.read()


def stream_clean_air(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the air silver table from raw readings and return it."""
    silver_dir = new_work_dir(spark, "silver")
    table = store.air_silver_table(spark, silver_dir)
    checkpoint_dir = filesystem.join(silver_dir, "checkpoint")
    records_df = stream_balanced_input(spark, folder, "air_records")
    tables.maintain_air_silver(records_df, table, checkpoint_dir).awaitTermination()
    return table.read().drop("run_ts", EXTRAS)


def stream_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings into an append-only feed, keeping each distinct revision."""
    job = monitors.DistinctReadings(spark, new_work_dir(spark, "readings"))
    job.start(Dataset(spark, folder).stream("air_records")).awaitTermination()
    return job.result()


def stream_traffic_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate speed and congestion per cell over three-hour sliding windows."""
    job = monitors.TrafficWindows(spark, new_work_dir(spark, "windows"))
    job.start(Dataset(spark, folder).stream("traffic_records")).awaitTermination()
    return job.result()


def stream_traffic_pollution_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each cell and hour with both high AQI and heavy congestion."""
    dataset = Dataset(spark, folder)
    job = monitors.PollutionAlerts(spark, new_work_dir(spark, "alerts"))
    job.start(
        dataset.stream("air_records"), dataset.stream("traffic_records")
    ).awaitTermination()
    return job.result()


def stream_sensor_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Group each sensor's readings into sessions; gaps between sessions indicate outages."""
    job = monitors.SensorUptime(spark, new_work_dir(spark, "uptime"))
    job.start(Dataset(spark, folder).stream("air_records")).awaitTermination()
    return job.result()


def stream_aqi_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then predict AQI for each traffic sample as it arrives."""
    dataset = Dataset(spark, folder)
    model_dir = new_work_dir(spark, "model")
    fit_and_save(with_split(model_features(dataset.gold())), model_dir)
    job = monitors.AqiScoring(spark, new_work_dir(spark, "scoring"))
    job.start(dataset.stream("traffic_records"), model_dir).awaitTermination()
    return job.result()
