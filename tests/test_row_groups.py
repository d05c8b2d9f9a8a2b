"""Check that no task sorts an entire large Parquet row group, even though scans cannot split it."""

import pytest
from pyspark.sql.functions import spark_partition_id, struct, to_json

from roadair import session
from roadair.operators import cleansing, frames
from roadair.queries import cleaning, conditions, health, joins, modelling, streams
from roadair.sources import filesystem, inputs
from tests.rows import frame, reading, values

SENSORS, HOURS, TASKS = 40, 24, 8
RECORDS = SENSORS * HOURS

QUERIES = [
    cleaning.clean_air,
    health.sensor_fault_detection,
    health.sensor_history,
    streams.stream_clean_air,
    health.sensor_calibration,
    cleaning.air_dedup,
    conditions.guideline_exceedances,
    joins.air_hourly,
    modelling.cell_profile_clusters,
    conditions.hourly_gap_fill,
    conditions.rolling_24h_pm25,
]


def write_feed(spark, input_dir, rows, files=1) -> str:
    records_df = frame(spark, "air_records", rows).repartition(files)
    records_df.write.parquet(f"{input_dir}/air_records.parquet")
    return str(input_dir)


def readings() -> list[dict]:
    return [
        reading(str(sensor), hour) for sensor in range(SENSORS) for hour in range(HOURS)
    ]


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory):
    return write_feed(spark, tmp_path_factory.mktemp("feed"), readings())


@pytest.fixture
def small_tasks(spark, one_row_group, monkeypatch):
    """Return a session with per-task limits lowered so the row group needs `TASKS` tasks."""
    size_bytes = filesystem.size(spark, one_row_group)
    monkeypatch.setattr(session, "FEED_BYTES_PER_TASK", size_bytes // TASKS)
    monkeypatch.setattr(session, "RECORDS_PER_TASK", RECORDS // TASKS)
    return spark.newSession()


@pytest.mark.parametrize("query", QUERIES)
def test_no_task_sorts_entire_row_group(small_tasks, one_row_group, monkeypatch, query):
    partition_sizes = []

    def keep_greatest_spy(df, keys, order):
        partition_sizes.extend(count_rows_per_partition(df))
        return frames.keep_greatest(df, keys, order)

    monkeypatch.setattr(cleansing, "keep_greatest", keep_greatest_spy)
    query(small_tasks, one_row_group)
    assert sum(partition_sizes) == RECORDS
    assert max(partition_sizes) < 2 * RECORDS / TASKS


def test_duplicate_records_are_evenly_partitioned_and_preserved(small_tasks, tmp_path):
    input_dir = write_feed(
        small_tasks, tmp_path, [reading()] * RECORDS + [{}, reading(None)]
    )
    balanced_df = inputs.read_balanced_input(small_tasks, input_dir, "air_records")
    raw_df = inputs.read_input(small_tasks, input_dir, "air_records")
    assert max(count_rows_per_partition(balanced_df)) < 2 * RECORDS / TASKS
    assert balanced_df.schema == raw_df.schema
    assert values(balanced_df, to_json(struct("*"))) == values(
        raw_df, to_json(struct("*"))
    )


def test_small_row_groups_are_not_shuffled(small_tasks, tmp_path):
    input_dir = write_feed(small_tasks, tmp_path, readings(), files=TASKS)
    raw_df = inputs.read_input(small_tasks, input_dir, "air_records")
    assert inputs.read_balanced_input(
        small_tasks, input_dir, "air_records"
    ).sameSemantics(raw_df)
