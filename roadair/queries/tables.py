"""Queries that build, refresh and publish the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadair.operators.cleansing import clean_air
from roadair.operators.envelopes import (
    MEASUREMENTS,
    RECORD_KINDS,
    extract_landed_records,
)
from roadair.operators.extras import explode_extras
from roadair.plans import incremental, rebuild
from roadair.plans.refresh import Settings, refresh
from roadair.queries.dataset import Dataset
from roadair.schemas import CELL_HOUR_KEY, EXTRAS, SENSOR_HOUR_KEY
from roadair.session import materialize, get_session_dir, new_work_dir
from roadair.sources import catalog, filesystem, store
from roadair.sources.inputs import input_path

# Columns stored in silver in addition to the cleansing output.
_PROVENANCE_COLUMNS = ("run_ts", EXTRAS)


def _build_refresh_settings(
    spark: SparkSession, input_dir: str, archive: str | None = None
) -> Settings:
    """Build settings with new landing and silver paths, and a stable gold path for the catalog."""
    output_dir = new_work_dir(spark, "refresh")
    published_dir = get_session_dir(spark, "published")
    return Settings(
        inputs=input_dir,
        archive=archive,
        landing=filesystem.join(output_dir, "landing"),
        silver=filesystem.join(output_dir, "silver"),
        gold=filesystem.join(published_dir, "gold"),
        database_folder=filesystem.join(published_dir, "database"),
    )


def _create_warehouse(spark: SparkSession) -> store.Warehouse:
    output_dir = new_work_dir(spark, "warehouse")
    return store.Warehouse.at(spark, silver=output_dir, gold=output_dir)


def parquet_overwrite_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overwrite silver and gold from the record tables and return row counts by table and date."""
    dataset = Dataset(spark, input_dir)
    warehouse = _create_warehouse(spark)
    rebuild.rebuild_from_records(*dataset.feeds_to_clean(), warehouse)
    return warehouse.rows_by_date()


def gold_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the gold table from Parquet, as the analyses and the model do."""
    return store.read_gold(spark, Dataset(spark, input_dir).store_gold())


def landing_to_gold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild silver and gold from all landed files, then read back the gold table."""
    output_dir = new_work_dir(spark, "warehouse")
    archive = input_path(input_dir, "landing_files")
    rebuild.rebuild_tables(
        spark, landing=None, silver=output_dir, gold=output_dir, archive=archive
    )
    return store.read_gold(spark, output_dir)


def silver_with_inferred_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild silver with provider-added fields and return both tables, tagged by `feed`."""
    files_df = Dataset(spark, input_dir).landed_files()
    warehouse = _create_warehouse(spark)
    rebuild.rebuild_silver(
        *(extract_landed_records(files_df, kind) for kind in RECORD_KINDS), warehouse
    )
    return rebuild.write_wide_silver(warehouse).silver_rows()


def refresh_with_provider_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh from the new runs, upsert the landed files, and return provider-added fields."""
    settings = _build_refresh_settings(spark, input_dir)
    refresh(spark, settings)
    warehouse = store.Warehouse.at(spark, settings.silver, settings.gold)
    incremental.apply_landed_files(Dataset(spark, input_dir).landed_files(), warehouse)

    def read_extra_fields(
        feed: str, table: store.DatePartitionedTable, key_columns: list[str]
    ) -> DataFrame:
        cleaned_columns = [
            name for name in table.schema.names if name not in _PROVENANCE_COLUMNS
        ]
        extras_df = explode_extras(
            table.read(), key_columns, cleaned_columns
        ).withColumnRenamed(key_columns[0], "source_id")
        return extras_df.select(lit(feed).alias("feed"), "*")

    air_df = read_extra_fields("air", warehouse.air, SENSOR_HOUR_KEY)
    return air_df.unionByName(
        read_extra_fields("traffic", warehouse.traffic, CELL_HOUR_KEY)
    )


def register_gold_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register gold as a catalog table and query it for daily aggregates."""
    settings = _build_refresh_settings(spark, input_dir)
    table = store.gold_table(spark, settings.gold)
    rebuild.store_gold(Dataset(spark, input_dir).gold(), table)
    table_name = catalog.register_table(table, database_folder=settings.database_folder)
    return spark.sql(f"""
        SELECT date_key, count(*) AS gold_rows, count(DISTINCT station_id) AS cells,
               sum(sensor_readings) AS sensor_readings, max(max_aqi) AS max_aqi
        FROM {table_name}
        GROUP BY date_key
        """)


def collect_to_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the end-to-end refresh on the landed files and new runs, and return the catalog table."""
    settings = _build_refresh_settings(
        spark, input_dir, archive=input_path(input_dir, "landing_files")
    )
    return spark.table(refresh(spark, settings))


def air_silver_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the landed readings into air silver and label each row with its change type."""
    dataset = Dataset(spark, input_dir)
    table = _create_warehouse(spark).air
    rebuild.write_silver(dataset.to_clean("air_records"), clean_air, table)
    before_df = materialize(table.read().drop(*_PROVENANCE_COLUMNS))
    incremental.upsert_air(
        extract_landed_records(dataset.landed_files(), MEASUREMENTS), table
    )
    return incremental.with_change_type(
        before_df, table.read().drop(*_PROVENANCE_COLUMNS), SENSOR_HOUR_KEY
    )


def gold_incremental_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Incrementally apply the landed files to silver and gold by date, and return gold."""
    dataset = Dataset(spark, input_dir)
    warehouse = _create_warehouse(spark)
    rebuild.rebuild_from_records(*dataset.feeds_to_clean(), warehouse)
    incremental.apply_landed_files(dataset.landed_files(), warehouse)
    return warehouse.gold.read()
