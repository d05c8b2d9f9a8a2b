"""Readers for the input tables, each a Parquet file or directory: `<input_dir>/<name>.parquet`."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from roadair import session
from roadair.sources import filesystem

# Tables that grow with every run and are sorted to find the latest records.
FEED_TABLES = ("air_records", "traffic_records", "air_pages", "flow_responses")

# A scan partition may hold this multiple of `RECORDS_PER_TASK` (about 600 MB of sort memory)
# before a shuffle is worth its cost.
MAX_SKEW_FACTOR = 4

# Chunks per target-size partition. Chunks keep consecutive rows together, which compresses well.
CHUNKS_PER_PARTITION = 64


def input_path(input_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return filesystem.join(input_dir, f"{name}.parquet")


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table. For feeds, scale parallelism with table size to keep tasks small."""
    session.apply_defaults(spark)
    path = input_path(input_dir, name)
    if name in FEED_TABLES:
        session.tune_parallelism(spark, filesystem.size(spark, path))
    return spark.read.parquet(path)


def stream_input(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    schema = read_input(spark, input_dir, name).schema
    reader = spark.readStream.schema(schema).options(
        **filesystem.stream_options(files_per_batch)
    )
    return reader.parquet(filesystem.to_literal_glob(input_path(input_dir, name)))


def read_balanced_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table for a step that sorts within partitions, such as cleaning.

    Partitions are sized by record count, since sort memory does not depend on compression.
    A scan cannot split a Parquet row group, and a typical 128 MB one holds ten million readings.
    Tables with such oversized partitions are repartitioned; others keep their scan partitioning.
    """
    df = read_input(spark, input_dir, name)
    return _repartition_by_file_position(
        df, _tune_parallelism_for_records(df, input_path(input_dir, name))
    )


def stream_balanced_input(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, repartitioning as in `read_balanced_input`.

    The files present at startup determine the partition count for every micro-batch.
    """
    num_partitions = _tune_parallelism_for_records(
        read_input(spark, input_dir, name), input_path(input_dir, name)
    )
    return _repartition_by_file_position(
        stream_input(spark, input_dir, name, files_per_batch), num_partitions
    )


def _tune_parallelism_for_records(df: DataFrame, path: str) -> int | None:
    """Scale the session's parallelism to a table's record count.

    Returns the target partition count, or None if the scan partitioning is sufficient.
    """
    spark = df.sparkSession
    size_bytes = filesystem.size(spark, path)
    if size_bytes <= session.FEED_BYTES_PER_TASK:
        return None
    # Counting reads only the Parquet footers, not the column data.
    total_rows = df.count()
    session.tune_parallelism(spark, size_bytes, total_rows)
    max_partition_rows = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    if (
        not total_rows
        or max_partition_rows <= MAX_SKEW_FACTOR * session.RECORDS_PER_TASK
    ):
        return None
    # Above this partition count, the shuffle itself would buffer the row group in memory.
    max_partitions = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = min(
        math.ceil(total_rows / session.RECORDS_PER_TASK), max_partitions
    )
    return num_partitions if max_partition_rows * num_partitions > total_rows else None


def _repartition_by_file_position(
    df: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Repartition rows by file position, which avoids key skew and is deterministic on retry.

    Round-robin partitioning is unsuitable: Spark sorts each task's rows to make it deterministic.
    """
    if not num_partitions:
        return df
    rows_per_chunk = math.ceil(session.RECORDS_PER_TASK / CHUNKS_PER_PARTITION)
    chunk_index = floor(col("_metadata.row_index") / rows_per_chunk)
    chunked_df = df.withColumn("_stretch", xxhash64("_metadata.file_path", chunk_index))
    return chunked_df.repartition(num_partitions, "_stretch").drop("_stretch")
