"""Catalog registration for the gold table, so that analysts can query it by name."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from roadair.monitoring import log
from roadair.operators.frames import quoted
from roadair.sources import filesystem
from roadair.sources.store import PARTITION_COLUMN, DatePartitionedTable

DATABASE = "air_quality_db"
GOLD_TABLE = "aqi_traffic_hourly"


def register_table(
    table: DatePartitionedTable,
    database: str = DATABASE,
    name: str = GOLD_TABLE,
    database_folder: str | None = None,
) -> str:
    """Create the database and an external table at `table.path` if they don't exist.

    The table preserves the declared column order and uses recursive file lookup, so it needs no
    partition repair when dates are added or removed. Spark would move a partition column to the
    end, so partitions are registered on a second table, `<name>_by_day`, with an extra `day`
    column for partition pruning. Raises ValueError if a name is already registered at another
    location; existing tables are never relocated. Returns the fully qualified table name.
    """
    table.require()
    spark = table.spark
    location = filesystem.qualify_path(spark, table.path)
    database_ddl = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if database_folder:
        database_ddl += f" LOCATION {_quote_sql_string(filesystem.qualify_path(spark, database_folder))}"
    spark.sql(database_ddl)

    def create_external_table(
        table_name: str, layout_clause: str, partitioned: bool
    ) -> str:
        qualified_name = f"{quoted(database)}.{quoted(table_name)}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}) USING PARQUET "
            f"{layout_clause} LOCATION {_quote_sql_string(location)}"
        )
        registered_location = _get_table_location(spark, qualified_name)
        if urlsplit(unquote(registered_location)) != urlsplit(unquote(location)):
            raise ValueError(
                f"{qualified_name} already shows {registered_location}, not {location}"
            )
        table.show_as(qualified_name, partitioned)
        return qualified_name

    qualified_name = create_external_table(
        name, "OPTIONS (compression 'snappy', recursiveFileLookup 'true')", False
    )
    create_external_table(
        f"{name}_by_day", f"PARTITIONED BY ({PARTITION_COLUMN} DATE)", True
    )
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "%s is in an in-memory catalog, so only this process can see it",
            qualified_name,
        )
    return qualified_name


def _get_table_location(spark: SparkSession, qualified_name: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    return next((row.data_type for row in details if row.col_name == "Location"), "")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
