"""Tests that shuffles colocate a day's hourly rows in one partition, which reduces shuffle size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from roadair.operators import cleansing, faults, frames
from roadair.plans.incremental import with_change_type
from roadair.schemas import INT, SENSOR_HOUR_KEY, struct
from tests.rows import frame, reading, sample, values


@pytest.fixture
def uncoalesced(spark):
    """Return a session that disables AQE coalescing and auto-broadcast to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def one_sensor_day(spark):
    return cleansing.clean_air(
        frame(spark, "air_records", [reading("1", n) for n in range(24)])
    )


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


def test_sensor_day_is_colocated_after_cleaning_and_change_detection(uncoalesced):
    silver_df = one_sensor_day(uncoalesced)
    assert count_rows_per_partition(silver_df) == [24]
    repartitioned_df = silver_df.repartition(5)
    assert count_rows_per_partition(
        with_change_type(repartitioned_df, repartitioned_df, SENSOR_HOUR_KEY)
    ) == [24]


def test_daily_partitioning_keeps_every_hour_value_distinct(spark):
    hours = [-(2**31), *range(-25, 50), 2**31 - 1]
    hours_df = frame(
        spark, struct(hour=INT), [{"hour": hour} for hour in [None, *hours]]
    )
    assert values(
        frames.apply_with_daily_partitioning(
            lambda df: df.distinct(), hours_df.union(hours_df)
        )
    ) == [None, *hours]
    assert (
        values(
            frames.apply_with_daily_partitioning(
                lambda left, right: left.join(right, "hour"), hours_df, hours_df
            )
        )
        == hours
    )


def test_sensor_day_is_colocated_after_adding_city_median(uncoalesced):
    with_median_df = faults._with_city_median(
        one_sensor_day(uncoalesced), faults.FaultRules()
    )
    assert count_rows_per_partition(with_median_df) == [24]


def test_cell_day_is_colocated_after_cleaning(uncoalesced):
    samples_df = frame(uncoalesced, "traffic_records", map(sample, range(24)))
    assert count_rows_per_partition(cleansing.clean_traffic(samples_df)) == [24]
