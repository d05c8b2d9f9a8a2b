"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from roadair.operators import quantiles, reports, requests
from roadair.queries import (
    collection,
    conditions,
    health,
    joins,
    landed,
    modelling,
    reporting,
)
from roadair.queries.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture
def large(spark):
    """Disable automatic broadcast joins so queries are planned as they are for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_gold_uses_three_shuffles_with_map_side_reduction(large, tables, plan_of):
    plan = plan_of(Dataset(large, tables).gold())
    assert count_plan_nodes(plan, "Exchange") == 3
    assert plan.count("row_number(), 1, Partial") == 2
    assert "partial_avg(aqi" in plan


def test_cleaning_pushes_down_filters_prunes_columns_and_parses_once(
    spark, tables, plan_of
):
    plan = plan_of(Dataset(spark, tables).gold())
    assert "LessThanOrEqual(value,1000.0)" in plan
    assert "GreaterThan(currentSpeed,0.0)" in plan
    for pruned_column in ("location_name", "local:string", "roadClosure"):
        assert pruned_column not in plan
    assert plan.count("RLIKE(date_utc") == 1


def test_landing_file_is_parsed_once(spark, tables, plan_of):
    plan = plan_of(landed.air_landing_scan(spark, tables))
    assert plan.count("StructField(measurements") == 1


def test_measurement_window_filter_is_pushed_down(spark, tables, plan_of):
    plan = plan_of(collection.measurement_window(spark, tables))
    assert "GreaterThanOrEqual(date.utc,2024-02-25T00:00:00Z)" in plan
    assert "LessThanOrEqual(date.utc,2024-03-03T00:00:00Z)" in plan


def test_location_lookup_is_broadcast_only_within_threshold(large, tables, plan_of):
    dataset = Dataset(large, tables)
    inputs = dataset["air_records"], requests.site_locations(dataset["sites"])
    broadcast_df, sort_merge_df = (
        requests.enrich_with_location(*inputs, threshold) for threshold in (10_000, 0)
    )
    assert count_plan_nodes(
        plan_of(broadcast_df), "Exchange"
    ) == 0 and "SortMergeJoin" in plan_of(sort_merge_df)
    assert (
        broadcast_df.count() == sort_merge_df.count()
        and broadcast_df.exceptAll(sort_merge_df).isEmpty()
    )


def test_quartiles_shuffle_only_counts(large, tables, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        quantiles, "materialize", lambda df: plans.append(plan_of(df)) or df
    )
    reporting.describe_gold(large, tables)
    (second_pass,) = plans
    assert "Join" not in second_pass
    assert (
        count_plan_nodes(second_pass, "Exchange")
        == count_plan_nodes(second_pass, "Scan")
        == 1
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- HashAggregate", second_pass)


def test_correlation_aggregates_use_whole_stage_codegen(spark, tables, plan_of):
    matrix_df = reports.correlation_matrix(
        joins.air_traffic_join(spark, tables), null_free=True
    )
    matrix_df.collect()
    assert plan_of(matrix_df).count("* HashAggregate") == 2


def test_cross_validation_does_not_shuffle_examples_by_fold(large, tables, plan_of):
    plan = plan_of(modelling.model_cross_validation(large, tables))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"hashpartitioning\(fold#\d+, \d+\)", plan)


def test_date_filter_prunes_gold_partitions(spark, tables, plan_of):
    one_day_df = joins.air_traffic_join(spark, tables).filter(
        col("date_key") == date(2024, 2, 20)
    )
    assert re.search(r"PartitionFilters: .*= 2024-02-20", plan_of(one_day_df))


@pytest.mark.parametrize(
    ("query", "limit"),
    [(reporting.worst_cells_per_day, 10), (reporting.scatter_sample, 500)],
)
def test_top_n_limit_is_applied_before_shuffle(spark, tables, plan_of, query, limit):
    assert f"row_number(), {limit}, Partial" in plan_of(query(spark, tables))


@pytest.mark.parametrize(
    "query",
    [
        collection.flow_response_decode,
        collection.request_quota_usage,
        joins.air_traffic_asof,
        joins.roadside_pm25_interpolation,
        health.colocated_sensor_agreement,
        health.cell_sensor_agreement,
        health.sensor_completeness,
        conditions.hourly_gap_fill,
        conditions.rolling_24h_pm25,
        conditions.road_closure_spells,
        conditions.travel_time_reliability,
    ],
)
def test_no_cross_join_single_partition_or_python_udf(large, tables, plan_of, query):
    plan = plan_of(query(large, tables))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
