"""Check that the row count per shuffle partition stays bounded as the feed grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from roadair import session
from roadair.operators import cleansing, frames, sensors, series
from roadair.queries import conditions, health, joins, modelling
from roadair.queries.dataset import Dataset
from roadair.sources import filesystem
from tests.rows import frame, reading, values

SENSORS, HOURS, TASKS = 40, 24, 8
RECORDS = SENSORS * HOURS

QUERIES = [
    health.sensor_history,
    health.sensor_calibration,
    joins.air_hourly,
    modelling.cell_profile_clusters,
    conditions.hourly_gap_fill,
    conditions.rolling_24h_pm25,
]

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
AQE_ENABLED_KEYS = [
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("feed")
    rows = [
        reading(str(sensor), hour) for sensor in range(SENSORS) for hour in range(HOURS)
    ]
    records_df = frame(spark, "air_records", rows).repartition(TASKS)
    records_df.write.parquet(f"{input_dir}/air_records.parquet")
    return str(input_dir)


@pytest.fixture
def one_partition(spark):
    """Return a session configured with a single shuffle partition."""
    new_session = spark.newSession()
    new_session.conf.set(SHUFFLE_PARTITIONS_KEY, "1")
    return new_session


@pytest.fixture
def shares(monkeypatch):
    """Capture the row count of each partition after the deduplication shuffle."""
    counts = []

    def keep_greatest_spy(df, keys, order):
        deduplicated_df = frames.keep_greatest(df, keys, order)
        counts.extend(
            values(deduplicated_df.groupBy(spark_partition_id()).count(), "count")
        )
        return deduplicated_df

    monkeypatch.setattr(cleansing, "keep_greatest", keep_greatest_spy)
    return counts


@pytest.mark.parametrize("switch", AQE_ENABLED_KEYS)
@pytest.mark.parametrize("query", QUERIES)
def test_partitions_stay_small_without_coalescing(
    one_partition, feed, shares, monkeypatch, query, switch
):
    size_bytes = filesystem.size(one_partition, feed)
    monkeypatch.setattr(session, "FEED_BYTES_PER_TASK", size_bytes // TASKS)
    one_partition.conf.set(switch, "false")
    query(one_partition, feed)
    assert sum(shares) == RECORDS
    assert max(shares) < RECORDS / 2


@pytest.mark.parametrize("query", QUERIES)
def test_partitions_stay_small_for_compressed_feed(
    one_partition, feed, shares, monkeypatch, query
):
    size_bytes = filesystem.size(one_partition, feed)
    monkeypatch.setattr(session, "FEED_BYTES_PER_TASK", size_bytes * 2 // 3)
    monkeypatch.setattr(session, "RECORDS_PER_TASK", RECORDS // TASKS)
    one_partition.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    one_partition.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
    )
    query(one_partition, feed)
    assert sum(shares) == RECORDS
    assert max(shares) < RECORDS / 2


@pytest.mark.parametrize("switch", AQE_ENABLED_KEYS)
def test_static_shuffle_partition_count_only_increases(one_partition, switch):
    one_partition.conf.set(switch, "false")
    for num_tasks, expected_partitions in [(1, "1"), (500, "500"), (20, "500")]:
        session.tune_parallelism(one_partition, num_tasks * session.FEED_BYTES_PER_TASK)
        assert one_partition.conf.get(SHUFFLE_PARTITIONS_KEY) == expected_partitions


@pytest.mark.parametrize(
    "operator", [sensors.calibration_factors, series.sensor_versions]
)
def test_plan_has_no_broadcast_joins(spark, feed, capsys, operator):
    result_df = operator(Dataset(spark, feed).air_silver())
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan
    assert "Broadcast" not in plan
