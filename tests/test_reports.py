"""Test hand-computed report edge cases and the error bounds of approximate reports."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from roadair.operators import pollution, quality, reports, roads, sensors
from roadair.operators.cleansing import valid_air
from roadair.queries import (
    conditions,
    dataset_sql,
    health,
    health_sql,
    landed,
    reporting,
)
from roadair.queries.reporting_sql import DESCRIBE_GOLD
from roadair.schemas import AIR_SILVER, GOLD
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, frame, keys, reading, sample, values


def gold_rows(spark, **columns):
    rows = [dict(zip(columns, row)) for row in zip(*columns.values())]
    defaults = {"station_id": "a", "is_rush_hour": True}
    return frame(
        spark, GOLD, [{**defaults, **keys(n), **row} for n, row in enumerate(rows)]
    )


def test_describe_interpolates_quartiles_and_keeps_all_null_columns(spark):
    gold_df = gold_rows(spark, avg_aqi=[1, 2, 3, 4])
    stats = {row[0]: row[1:] for row in values(reports.describe(gold_df))}
    assert stats["avg_aqi"] == pytest.approx(
        (4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4)
    )
    assert stats["max_aqi"] == (0, *[None] * 7)


def test_correlation_is_null_for_constant_column(spark):
    gold_df = gold_rows(spark, avg_aqi=[3, 2, 1], avg_pm25=[7, 7, 7])
    matrix = {row[:2]: row[2] for row in values(reports.correlation_matrix(gold_df))}
    assert matrix["hour", "avg_aqi"] == matrix["avg_aqi", "hour"] == pytest.approx(-1)
    assert matrix["hour", "hour"] == 1
    assert matrix["avg_pm25", "avg_pm25"] is matrix["avg_pm25", "hour"] is None


def test_single_group_keeps_its_label(spark):
    assert values(reports.rush_hour_labelled(gold_rows(spark, avg_aqi=[5]))) == [
        ("Rush Hour", 5)
    ]


def test_boundary_values_fall_in_upper_bin(spark):
    gold_df = gold_rows(
        spark,
        avg_congestion_index=[0.1499, 0.15, 0.95, 1e300],
        avg_aqi=[9.99, 29.9999999, 290, 300],
    )
    assert values(reports.congestion_aqi_density(gold_df).drop("is_rush_hour")) == [
        (2, 0, 1),
        (3, 3, 1),
        (19, 29, 2),
    ]


def test_scatter_sample_is_uniform_and_deterministic(spark):
    gold_df = gold_rows(
        spark, avg_aqi=range(20_020), is_rush_hour=[True] * 20_000 + [False] * 20
    )
    sample_df = reports.scatter_sample(gold_df)
    assert_same_rows(sample_df, reports.scatter_sample(gold_df.repartition(5)))
    assert sample_df.filter("NOT is_rush_hour").count() == 20
    quantiles = np.array(values(sample_df.filter("is_rush_hour"), "avg_aqi")) / 20_000
    assert len(set(quantiles)) == 500
    assert np.abs(quantiles - np.arange(500) / 500).max() < 0.08


def assert_near_rank(estimate: float, probability: float, data: np.ndarray) -> None:
    min_rank = np.sum(data < estimate - 1e-9) + 1
    max_rank = np.sum(data <= estimate + 1e-9)
    tolerance = 0.001 * len(data) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= probability * len(data) <= max_rank + tolerance


def test_approximate_quartiles_are_within_rank_tolerance(spark, tables):
    stats = reporting.describe_gold_approx(spark, tables).toArrow()
    exact_stats = run_sql(DESCRIBE_GOLD, tables).drop_columns(list(reports.QUARTILES))
    assert_same_rows(stats.drop_columns(list(reports.QUARTILES)), exact_stats)
    gold_table = run_sql(dataset_sql.GOLD, tables)
    for row in stats.to_pylist():
        for name, probability in reports.QUARTILES.items():
            assert_near_rank(
                row[name], probability, gold_table[row["column_name"]].to_numpy()
            )


def test_city_percentiles_are_within_rank_tolerance(spark, tables):
    grouped = run_sql(
        f"SELECT city, list(value) FROM ({dataset_sql.VALID_AIR}) GROUP BY 1", tables
    )
    readings_by_city = dict(zip(*grouped.to_pydict().values()))
    for row in conditions.city_pm25_percentiles_approx(spark, tables).collect():
        readings = np.array(readings_by_city.pop(row.city))
        assert (row.readings, row.max_pm25) == (len(readings), readings.max())
        for name, probability in pollution.PM25_PERCENTILES.items():
            assert_near_rank(row[name], probability, readings)
    assert not readings_by_city


def test_approximate_distinct_counts_are_within_tolerance(spark, tables):
    exact = run_sql(health_sql.EXACT_DAILY_DISTINCT_COUNTS, tables).to_pylist()
    rows = health.daily_distinct_counts_approx(spark, tables).collect()
    estimated = {row.date_key: row for row in rows}
    assert len(estimated) == len(exact)
    for day, record_count, *distinct_counts in map(dict.values, exact):
        assert estimated[day].records == record_count
        assert list(estimated[day][2:]) == pytest.approx(distinct_counts, rel=0.03)


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    base_df = valid_air(frame(spark, "air_records", [reading()]))
    unique_df = base_df.withColumn(
        "location_id", explode(sequence(lit(1), lit(200_000)))
    )
    counts = values(quality.daily_distinct_counts(unique_df).drop("records"))
    duplicated_df = unique_df.union(unique_df).repartition(5)
    assert counts == values(
        quality.daily_distinct_counts(duplicated_df).drop("records")
    )
    assert counts[0][1] == pytest.approx(200_000, rel=0.03)


def test_replayed_envelopes_contain_all_rows(spark, tables):
    summary = landed.landing_json_sink(spark, tables).toArrow()
    counts_sql = " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, run_ts, count(*) AS records FROM {feed}_records GROUP BY ALL"
        for feed in ("air", "traffic")
    )
    assert_same_rows(
        summary.select(["feed", "run_ts", "records"]), run_sql(counts_sql, tables)
    )
    assert max(summary["largest_envelope"].to_pylist()) <= 1000


def test_gaps_and_rolling_windows_span_block_boundaries(spark):
    hours = [*range(0, 700, 5), 1500, 1523, 1524]
    air_df = frame(
        spark, AIR_SILVER, [{"location_id": "1", "value": h, **keys(h)} for h in hours]
    )
    windows = [
        [earlier for earlier in hours if 0 <= hour - earlier < 24] for hour in hours
    ]
    assert [row[3:] for row in values(pollution.rolling_pm25(air_df))] == [
        (len(window), np.mean(window), max(window)) for window in windows
    ]
    assert values(
        sensors.sensor_completeness(air_df, frame(spark, "sites", [{"id": 2}]))
    ) == [
        ("1", False, len(hours), at(0), at(1524), len(hours) / 1525, 804),
        ("2", True, 0, None, None, None, None),
    ]


def test_slicing_dense_cell_preserves_all_sensor_pairs(spark):
    rows = [
        {"location_id": f"{n:02}", "station_id": cell, "value": n + hour, **keys(hour)}
        for n in range(12)
        for hour, cell in enumerate(["1.0_1.0"] * (23 if n == 0 else 24) + ["1.0"] * 5)
    ]
    pairs_df = sensors.colocated_agreement(
        frame(spark, AIR_SILVER, rows), sensors_per_slice=4
    )
    assert values(pairs_df) == [
        (f"{a:02}", f"{b:02}", 24, a - b, b - a, pytest.approx(1))
        for a in range(1, 12)
        for b in range(a + 1, 12)
    ]


def test_closure_intervals_end_at_open_report_or_long_gap(spark):
    reports_by_hour = [
        (0, "true"),
        (2, "TRUE"),
        (2, "false"),
        (4.01, "true"),
        (5, "false"),
    ]
    reports_by_hour += [(5.5, "true"), (6, " false"), (6.5, "True")]
    rows = [sample(hour, speed=0, roadClosure=state) for hour, state in reports_by_hour]
    intervals_df = roads.closure_intervals(frame(spark, "traffic_records", rows * 2))
    assert [row[2:] for row in values(intervals_df)] == [
        (at(0), at(2), 2),
        (at(4.01), at(4.01), 1),
        (at(5.5), at(6.5), 2),
    ]


def test_hotspot_event_spans_diagonal_cells_midnight_and_zero_coordinates(spark):
    hotspots = [
        ("0.01_0.0", 23),
        ("0.0_-0.01", 23),
        ("-0.01_-0.02", 24),
        ("0.0_-0.01", 25),
    ]
    hotspots += [("0.0_-0.01", 27), ("0.0", 24)]
    rows = [
        {"station_id": cell, "max_aqi": 100 + hour, **keys(hour)}
        for cell, hour in hotspots
    ]
    rows.append({"station_id": "0.0_-0.01", "max_aqi": 100, **keys(26)})
    assert values(pollution.hotspot_events(frame(spark, GOLD, rows))) == [
        (at(23), "0.01_0.0", at(25), 3, 4, 125),
        (at(27), "0.0_-0.01", at(27), 1, 1, 127),
    ]


def test_uncongested_segment_splits_corridor(spark):
    segments = [
        (-1.0, -0.0, 30),
        (1.0, 0.0, 1),
        (1.0, 2.0, 31),
        (2.0, 3.0, 5),
        (3.0, 4.0, 0),
    ]
    rows = [
        {
            "segment_id": 9 - n,
            "lat1": 5,
            "lat2": 5,
            "lon1": a,
            "lon2": b,
            "currentSpeed": speed,
        }
        for n, (a, b, speed) in enumerate(segments)
    ]
    segments_df = frame(
        spark, "road_segments", [{**row, "freeFlowSpeed": 60} for row in rows]
    )
    assert values(roads.congested_corridors(segments_df)) == [
        (6, 6, 1),
        (8, 8, 2),
        (9, 8, 2),
    ]
