"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORK_FOLDER_NAME = "roadair-work"

RUNTIME_DEFAULTS = {
    # Most jobs begin with the same cleaning stages; this lets them share the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark sizes tasks by compressed bytes, and a task sorts all of its rows. In memory, readings
    # take about 40 times their Parquet size and over 10 times their shuffle size.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# This much feed data on disk holds up to a million records, or about 300 MB of sort memory.
FEED_BYTES_PER_TASK = 8 * 2**20
SHUFFLE_BYTES_PER_TASK = 16 * 2**20

# Target records per task when a feed's record count is known.
RECORDS_PER_TASK = 2**19

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`."""
    builder = SparkSession.builder.appName("roadair")
    if master:
        builder = builder.master(master)
    defaults = {} if SparkSession.getActiveSession() else STARTUP_DEFAULTS
    spark = builder.config(map={**defaults, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply `RUNTIME_DEFAULTS` without overriding values that are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_parallelism(spark: SparkSession, feed_bytes: int, records: int = 0) -> None:
    """Scale the session's scan and shuffle parallelism to a feed's size on disk.

    With a fixed partition count, rows per task would grow with the feed. Counts are only ever
    increased. AQE coalesces small shuffle partitions, so the advisory size is capped to keep the
    coalesced partitions from getting too large. Pass the record count as `records` if known: a
    feed that compresses well needs more tasks than its size suggests.
    """
    apply_defaults(spark)
    num_tasks = math.ceil(
        max(feed_bytes / FEED_BYTES_PER_TASK, records / RECORDS_PER_TASK)
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        _get_shuffle_partitions_key(spark): shuffle_partitions,
    }
    for key, default in defaults.items():
        if num_tasks > int(spark.conf.get(key, None) or default):
            spark.conf.set(key, num_tasks)
            _cap_advisory_partition_size(spark)


def _get_shuffle_partitions_key(spark: SparkSession) -> str:
    """Return the shuffle partition config key. `initialPartitionNum` requires AQE coalescing."""
    aqe_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(flag).strip().lower() == "true" for flag in aqe_flags):
        return "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return "spark.sql.shuffle.partitions"


def _cap_advisory_partition_size(spark: SparkSession) -> None:
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if to_bytes(spark.conf.get(key)) > SHUFFLE_BYTES_PER_TASK:
        spark.conf.set(key, SHUFFLE_BYTES_PER_TASK)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadair-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for a job with no configured output location."""
    return f"{get_shared_dir(spark)}/{WORK_FOLDER_NAME}/{purpose}-{uuid.uuid4().hex}"


def get_session_dir(spark: SparkSession, purpose: str) -> str:
    """Return a stable path in the shared directory that is unique to this Spark application."""
    sc = spark.sparkContext
    app_suffix = f"{sc.applicationId}-{sc.startTime}"
    return f"{get_shared_dir(spark)}/{WORK_FOLDER_NAME}/{purpose}-{app_suffix}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't idle the cluster.

    Returns the results in order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's coefficients."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
