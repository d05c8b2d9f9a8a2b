"""Tables stored as plain Snappy Parquet directories. Each table assumes a single writer."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    transform,
)
from pyspark.sql.types import StructField, StructType

from roadair import schemas
from roadair.monitoring import ObservedMetric, observe_row_count
from roadair.operators.frames import quoted
from roadair.session import materialize, create_small_dataframe
from roadair.sources import filesystem

AIR_SILVER_FOLDER = "aqi_clean"
TRAFFIC_SILVER_FOLDER = "traffic_clean"
GOLD_FOLDER = "aqi_traffic_joined"

PARTITION_COLUMN = "day"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Dates = Collection[date | None]

# Catalog tables registered by this process: path -> {catalog name: is partitioned}.
_catalog_names: dict[str, dict[str, bool]] = defaultdict(dict)


def overwrite_table(rows: DataFrame, base_path: str, name: str) -> DataFrame:
    """Overwrite the unpartitioned table `name` under `base_path` and read it back."""
    path = filesystem.join(base_path, name)
    rows.write.parquet(path, mode="overwrite", compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _distinct_dates() -> Column:
    """Aggregate the distinct `date_key` values (at most one per day), using '' for null.

    Dates are exchanged with Spark as strings to preserve sentinel values such as 0001-01-01.
    """
    return transform(collect_set(array("date_key")), lambda day: concat_ws("", day[0]))


def _parse_dates(date_strings: Collection[str]) -> set[date | None]:
    return {date.fromisoformat(value) if value else None for value in date_strings}


def collect_dates(rows: DataFrame) -> set[date | None]:
    """Collect the distinct `date_key` values to the driver."""
    return _parse_dates(rows.agg(_distinct_dates()).first()[0])


def gather_dates(rows: DataFrame) -> DataFrame:
    """Rebalance by `date_key` to avoid small files. Spark splits skewed dates across tasks."""
    return rows.hint("rebalance", "date_key")


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by `date_key`, so updates rewrite only the affected partitions.

    Partition directories are named like `day=2024-02-19`. `date_key` is also stored in the data
    files, so any Parquet reader sees all columns in schema order.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table or only `dates`. Filters on `date_key` use partition pruning."""
        paths = self._existing(dates)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        read_schema = StructType(
            [*self.schema, StructField(PARTITION_COLUMN, schemas.DATE)]
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.withColumn("date_key", col(PARTITION_COLUMN)).drop(PARTITION_COLUMN)

    def exists(self) -> bool:
        """Return whether the table has been written. A missing table reads as empty."""
        return filesystem.exists(self.spark, self.path)

    def require(self) -> None:
        """Raise if the table is missing, so a mistyped path is not treated as an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")

    def show_as(self, catalog_name: str, partitioned: bool = False) -> None:
        """Refresh `catalog_name` now and after each write, since Spark caches file listings."""
        _catalog_names[self.path][catalog_name] = partitioned
        self._refresh(catalog_name)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self.replace_gathered(self._by_date(rows))

    def replace_gathered(self, rows: DataFrame) -> int:
        """Like `replace`, but skip the shuffle for rows already rebalanced by `gather_dates`."""
        count_metric = observe_row_count(self._conformed(rows))
        self._write(count_metric.frame, "overwrite")
        if not (row_count := count_metric.value()):
            self._write_empty(None)
        return row_count

    def replace_dates(self, rows: DataFrame, dates: Dates) -> None:
        """Overwrite the `dates` partitions with `rows`, which must not derive from this table."""
        self._set_dates(self._by_date(rows), dates)

    def append_distinct(self, rows: DataFrame) -> Dates:
        """Append the distinct `rows` not already in the table and return all input dates.

        `rows` must not contain nulls. Existing files are never rewritten, and retrying an
        interrupted append adds only the missing rows.
        """
        rows = rows.select(*self.schema.names).distinct()
        if not self.exists():
            return self._overwrite_dates(self._by_date(rows))
        rows = materialize(rows)
        dates = collect_dates(rows)
        new_df = rows.join(self.read(dates), self.schema.names, "left_anti")
        self._write(self._by_date(new_df), "append")
        return dates

    def merge(
        self,
        rows: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        by: str | None = None,
    ) -> Dates:
        """Upsert `rows`, which must have unique keys, and return the affected dates.

        `resolve` receives the union of new and existing rows for those dates and must return one
        row per key. Existing columns outside the declared schema are kept and are null in new rows.

        `by` names a high-cardinality key column. If given, a single range repartition on the date
        and that column both serves `resolve` and clusters the output files by date.
        """
        self.recover()
        if not self.exists():
            return self._overwrite_dates(self._by_date(rows))
        rows = materialize(self._conformed(rows))
        dates = collect_dates(rows)
        table = self._with_stored_columns(self._existing(dates))
        combined_df = table.read(dates).unionByName(rows, allowMissingColumns=True)
        if by:
            merged_df = resolve(combined_df.repartitionByRange("date_key", by))
            table._rewrite_gathered(table._conformed(merged_df), dates)
        else:
            table.rewrite_dates(resolve(combined_df), dates)
        return dates

    def rewrite_dates(self, rows: DataFrame, dates: Dates) -> None:
        """Overwrite the `dates` partitions with `rows`, which may derive from this table.

        Partition overwrites are not atomic and the table holds the only copy of its data, so `rows`
        are first staged in `_pending`. This lets `recover` complete an interrupted rewrite.
        """
        self._rewrite_gathered(self._by_date(rows), dates)

    def _rewrite_gathered(self, rows: DataFrame, dates: Dates) -> None:
        if dates:
            rows.write.parquet(self._pending("rows"), mode="overwrite")
            date_strings = [day.isoformat() if day else "" for day in dates]
            filesystem.write_list(self.spark, self._pending("dates"), date_strings)
            self.recover()

    def recover(self) -> None:
        """Complete any pending rewrite. Call this before deriving a new rewrite from the table."""
        if dates := _parse_dates(
            filesystem.read_list(self.spark, self._pending("dates"))
        ):
            self._set_dates(self.spark.read.parquet(self._pending("rows")), dates)
            filesystem.write_list(self.spark, self._pending("dates"), [])
            empty_df = create_small_dataframe(self.spark, [], self.schema)
            empty_df.write.parquet(self._pending("rows"), "overwrite")

    def _set_dates(self, rows: DataFrame, dates: Dates) -> None:
        for day in set(dates) - self._overwrite_dates(rows):
            if filesystem.exists(self.spark, self._subfolder(day)):
                self._write_empty(day)

    def _existing(self, dates: Dates | None) -> list[str]:
        paths = [self.path] if dates is None else map(self._subfolder, dates)
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _with_stored_columns(self, paths: list[str]) -> DatePartitionedTable:
        stored_schema = (
            self.spark.read.parquet(*paths, mergeSchema=True).schema if paths else []
        )
        extra_fields = [
            field for field in stored_schema if field.name not in self.schema.names
        ]
        return DatePartitionedTable(
            self.spark, self.path, StructType([*self.schema, *extra_fields])
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns, adding a null extras column for non-JSON records."""
        if schemas.EXTRAS not in rows.columns:
            rows = rows.withColumn(schemas.EXTRAS, lit(None).cast("string"))
        return rows.select(*map(quoted, self.schema.names))

    def _pending(self, name: str) -> str:
        return filesystem.join(self.path, "_pending", name)

    def _overwrite_dates(self, rows: DataFrame) -> set[date | None]:
        """Dynamically overwrite the partitions present in `rows` and return their dates."""
        dates_metric = ObservedMetric(rows, _distinct_dates())
        self._write(dates_metric.frame, "overwrite", scope="dynamic")
        return _parse_dates(dates_metric.value())

    def _by_date(self, rows: DataFrame) -> DataFrame:
        return gather_dates(self._conformed(rows))

    def _write(self, rows: DataFrame, mode: str, scope: str = "static") -> None:
        writer = filesystem.with_isolated_staging(
            rows.withColumn(PARTITION_COLUMN, col("date_key")).write
        )
        writer.option("partitionOverwriteMode", scope).parquet(
            self.path, mode, partitionBy=PARTITION_COLUMN, compression="snappy"
        )
        self._refresh_catalog()

    def _write_empty(self, day: date | None) -> None:
        """Overwrite a partition with a single empty file that preserves the schema."""
        empty_df = create_small_dataframe(self.spark, [], self.schema)
        empty_df.write.parquet(self._subfolder(day), "overwrite", compression="snappy")
        self._refresh_catalog()

    def _subfolder(self, day: date | None) -> str:
        return filesystem.join(self.path, f"{PARTITION_COLUMN}={day or NULL_PARTITION}")

    def _refresh_catalog(self) -> None:
        for name in filter(
            self.spark.catalog.tableExists, _catalog_names.get(self.path, ())
        ):
            self._refresh(name)

    def _refresh(self, catalog_name: str) -> None:
        if _catalog_names[self.path][catalog_name]:
            self.spark.sql(f"REPAIR TABLE {catalog_name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(catalog_name)


def _silver_table(
    spark: SparkSession, base_path: str, name: str, base_schema: StructType
) -> DatePartitionedTable:
    schema = StructType([*base_schema, StructField(schemas.EXTRAS, schemas.STRING)])
    return DatePartitionedTable(spark, filesystem.join(base_path, name), schema)


def air_silver_table(spark: SparkSession, base_path: str) -> DatePartitionedTable:
    """Return the air quality silver table under `base_path`."""
    return _silver_table(spark, base_path, AIR_SILVER_FOLDER, schemas.AIR_SILVER)


def traffic_silver_table(spark: SparkSession, base_path: str) -> DatePartitionedTable:
    """Return the traffic silver table under `base_path`."""
    return _silver_table(
        spark, base_path, TRAFFIC_SILVER_FOLDER, schemas.TRAFFIC_SILVER
    )


def gold_table(spark: SparkSession, base_path: str) -> DatePartitionedTable:
    """Return the gold table under `base_path`."""
    return DatePartitionedTable(
        spark, filesystem.join(base_path, GOLD_FOLDER), schemas.GOLD
    )


def read_gold(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the gold table under `base_path`, raising if it does not exist."""
    table = gold_table(spark, base_path)
    table.require()
    return table.read()


@dataclass(frozen=True)
class Warehouse:
    """The air quality and traffic silver tables and the gold table."""

    air: DatePartitionedTable
    traffic: DatePartitionedTable
    gold: DatePartitionedTable

    @classmethod
    def at(cls, spark: SparkSession, silver: str, gold: str) -> Warehouse:
        """Create a warehouse from the silver and gold base paths, which may be the same."""
        return cls(
            air_silver_table(spark, silver),
            traffic_silver_table(spark, silver),
            gold_table(spark, gold),
        )

    def rows_by_date(self) -> DataFrame:
        """Return the `row_count` per `table_name` and `date_key`."""
        air_df, traffic_df, gold_df = (
            table.read().select(lit(name).alias("table_name"), "date_key")
            for name, table in (
                (AIR_SILVER_FOLDER, self.air),
                (TRAFFIC_SILVER_FOLDER, self.traffic),
                (GOLD_FOLDER, self.gold),
            )
        )
        grouped = (
            air_df.unionByName(traffic_df)
            .unionByName(gold_df)
            .groupBy("table_name", "date_key")
        )
        return grouped.agg(count("*").alias("row_count"))

    def silver_rows(self) -> DataFrame:
        """Union both silver tables, with a `feed` column identifying the source.

        Traffic columns whose type conflicts with an air column of the same name are prefixed.
        """
        air_types = {field.name.lower(): field.dataType for field in self.air.schema}
        renames = {
            field.name: f"traffic_{field.name}"
            for field in self.traffic.schema
            if air_types.get(field.name.lower(), field.dataType) != field.dataType
        }
        air_df = self.air.read().select(lit("air").alias("feed"), "*")
        traffic_df = self.traffic.read().select(lit("traffic").alias("feed"), "*")
        return air_df.unionByName(
            traffic_df.withColumnsRenamed(renames), allowMissingColumns=True
        )
