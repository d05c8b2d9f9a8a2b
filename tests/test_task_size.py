"""Tests that task count scales with feed size, even when session parallelism is low."""

import pytest
from pyspark.sql.functions import spark_partition_id

from roadair import session
from roadair.operators import cleansing, frames
from roadair.queries import cleaning, conditions, health, joins, modelling, streams
from roadair.sources import filesystem
from tests.rows import frame, reading, values

SENSORS, HOURS, FILES = 40, 24, 8

QUERIES = [
    cleaning.clean_air,
    health.sensor_fault_detection,
    health.sensor_history,
    streams.stream_clean_air,
    health.sensor_calibration,
    cleaning.air_dedup,
    joins.air_hourly,
    modelling.cell_profile_clusters,
    conditions.hourly_gap_fill,
    conditions.rolling_24h_pm25,
]

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def one_task(spark):
    """Return a new session configured to scan and shuffle an entire feed in a single task."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "1")
    isolated_session.conf.set("spark.sql.files.minPartitionNum", "1")
    isolated_session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    return isolated_session


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    feed_dir = tmp_path_factory.mktemp("feed")
    rows = [
        reading(str(sensor), hour) for sensor in range(SENSORS) for hour in range(HOURS)
    ]
    records_df = frame(spark, "air_records", rows).repartition(FILES)
    records_df.write.parquet(f"{feed_dir}/air_records.parquet")
    return str(feed_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_large_feed_deduplication_is_spread_across_partitions(
    one_task, feed, monkeypatch, query
):
    partition_sizes = []

    def spy_keep_greatest(df, keys, order):
        deduplicated_df = frames.keep_greatest(df, keys, order)
        for stage_df in (df, deduplicated_df):
            partition_sizes.append(
                values(stage_df.groupBy(spark_partition_id()).count(), "count")
            )
        return deduplicated_df

    monkeypatch.setattr(cleansing, "keep_greatest", spy_keep_greatest)
    monkeypatch.setattr(
        session, "FEED_BYTES_PER_TASK", filesystem.size(one_task, feed) // FILES
    )
    one_task.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1k")
    one_task.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    query(one_task, feed)
    assert [sum(row_counts) for row_counts in partition_sizes] == [SENSORS * HOURS] * 2
    assert max(map(max, partition_sizes)) < SENSORS * HOURS / 2


def test_parallelism_increases_only_for_large_feeds_and_never_decreases(one_task):
    one_task.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1g")
    session.tune_parallelism(one_task, session.FEED_BYTES_PER_TASK)
    assert (
        one_task.conf.get(INITIAL_PARTITIONS_KEY, None),
        one_task.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == (None, "1g")
    for num_tasks in (500, 20):
        session.tune_parallelism(one_task, num_tasks * session.FEED_BYTES_PER_TASK)
        assert one_task.conf.get(INITIAL_PARTITIONS_KEY) == "500"
        assert one_task.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(
            session.SHUFFLE_BYTES_PER_TASK
        )
