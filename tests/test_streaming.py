"""Check that streaming matches batch results despite out-of-order data and micro-batch replays."""

import random

import pytest

from roadair import cli
from roadair.models.features import model_features, with_split
from roadair.models.linear import LinearModel, Term
from roadair.operators.cleansing import valid_air
from roadair.operators.envelopes import SEGMENTS
from roadair.operators.gold import build_gold_from_records
from roadair.plans.land import replay_records
from roadair.plans.training import fit_and_save
from roadair.queries import streams_sql
from roadair.sources.inputs import stream_input
from roadair.sources.landing import LandingZone
from roadair.sources.store import Warehouse, air_silver_table
from roadair.streaming import monitors, tables, triggers
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    at,
    list_data_files,
    envelope,
    frame,
    reading,
    sample,
    values,
    write_files,
    write_inputs,
)


def make_batch(seed: int) -> dict:
    """Generate rows over the same two days so later batches update, duplicate and backfill data."""
    choice = random.Random(seed).choice
    hours = [step / 2 for step in range(96)]
    air = [
        reading(
            choice("12"),
            choice(hours),
            choice([5.0, 80.0, -1.0]),
            choice([51.511, 51.52]),
        )
        for _ in range(50)
    ]
    traffic = [
        sample(choice(hours), choice([10.0, 30.0, 50.0, 0.0])) for _ in range(30)
    ]
    traffic = [{**row, "freeFlowSpeed": choice([60.0, 90.0])} for row in traffic]
    return {
        "air_records": [
            *air,
            *air[:3],
            reading(when="2000-01-01T00:00:00Z"),
            reading(when=None),
        ],
        "traffic_records": [*traffic, *traffic[:3], sample(captured_at="unknown")],
    }


BATCHES = [make_batch(1), make_batch(2)]


def all_rows(spark, table_name):
    return frame(
        spark, table_name, [row for batch in BATCHES for row in batch[table_name]]
    )


@pytest.fixture(autouse=True)
def every_batch_twice(monkeypatch):
    """Process each micro-batch twice, as Spark does if a query stops just before the commit."""
    original = triggers.for_each_batch

    def start_with_replay(stream, apply, *args):
        return original(stream, lambda *batch: (apply(*batch), apply(*batch)), *args)

    monkeypatch.setattr(triggers, "for_each_batch", start_with_replay)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a runner that restarts a job after each new batch and returns the input directory."""

    def run(start, *names, after_each=lambda: None):
        for batch in BATCHES:
            input_dir = write_inputs(spark, tmp_path / "inputs", **batch)
            start(
                *(stream_input(spark, input_dir, name, 1) for name in names)
            ).awaitTermination()
            after_each()
        return input_dir

    return run


@pytest.mark.parametrize(
    ("monitor", "names", "sql"),
    [
        (
            monitors.TrafficWindows,
            ["traffic_records"],
            streams_sql.STREAM_TRAFFIC_WINDOWS,
        ),
        (monitors.SensorUptime, ["air_records"], streams_sql.STREAM_SENSOR_UPTIME),
        (
            monitors.PollutionAlerts,
            ["air_records", "traffic_records"],
            streams_sql.STREAM_TRAFFIC_POLLUTION_ALERTS,
        ),
    ],
    ids=["windows", "uptime", "alerts"],
)
def test_monitor(spark, tmp_path, feed, monitor, names, sql):
    job = monitor(spark, str(tmp_path / "job"))
    expected = run_sql(sql, feed(job.start, *names))
    assert len(expected) > 3
    assert_same_rows(job.result(), expected)


def test_late_reading_merges_uptime_sessions_without_rewriting_other_partitions(
    spark, tmp_path
):
    job = monitors.SensorUptime(spark, str(tmp_path))

    def apply_batch(*readings) -> set:
        job.apply(valid_air(frame(spark, "air_records", readings)), 0)
        return list_data_files(tmp_path / "spells")

    hours = {"1": (22, 26, 200), "2": (5, 100)}
    before = apply_batch(
        *(reading(sensor, hour) for sensor in hours for hour in hours[sensor])
    )
    after = apply_batch(reading("1", 24))

    assert values(job.result()) == [
        ("1", at(22), at(26), 3),
        ("1", at(200), at(200), 1),
        ("2", at(5), at(5), 1),
        ("2", at(100), at(100), 1),
    ]
    assert {path.parent.name for path in before & after} == {
        "day=2024-01-05",
        "day=2024-01-09",
    }
    assert apply_batch(reading("1", 24)) == after


def test_scoring_uses_configured_rules(spark, tmp_path):
    LinearModel((Term("is_rush_hour", 0.0, 1.0, 100.0),), 0.0).save(
        spark, str(tmp_path)
    )
    input_dir = write_inputs(
        spark, tmp_path / "inputs", traffic_records=[sample(8), sample(12)]
    )
    (tmp_path / "rules.toml").write_text("[rules]\nrush_hours = [12]")
    options = {"inputs": input_dir, "output": tmp_path, "model": tmp_path}
    cli_args = [f"--{name}={value}" for name, value in options.items()]
    assert (
        cli.main(["monitor", "scoring", *cli_args, f"--config={tmp_path}/rules.toml"])
        == 0
    )
    scored_df = monitors.AqiScoring(spark, f"{tmp_path}/scoring").result()
    assert values(scored_df, "hour", "predicted_aqi") == [(8, 0.0), (12, 100.0)]


def test_distinct_readings_are_append_only(spark, tmp_path, feed):
    job = monitors.DistinctReadings(spark, str(tmp_path))
    snapshots = []
    table_dir = tmp_path / "readings"
    input_dir = feed(
        job.start,
        "air_records",
        after_each=lambda: snapshots.append(list_data_files(table_dir)),
    )
    assert snapshots[0] < snapshots[1]
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_DISTINCT_READINGS, input_dir)
    )


def test_air_silver(spark, tmp_path, feed):
    table = air_silver_table(spark, str(tmp_path))
    checkpoint = str(tmp_path / "checkpoint")
    input_dir = feed(
        lambda df: tables.maintain_air_silver(df, table, checkpoint), "air_records"
    )
    expected = run_sql(streams_sql.STREAM_CLEAN_AIR, input_dir)
    assert_same_rows(table.read().drop("run_ts", "extras"), expected)


@pytest.fixture(scope="module")
def gold(spark):
    return build_gold_from_records(
        all_rows(spark, "air_records"), all_rows(spark, "traffic_records")
    )


def test_scoring(spark, tmp_path, feed, gold):
    fit_and_save(with_split(model_features(gold)), str(tmp_path))
    job = monitors.AqiScoring(spark, str(tmp_path / "job"))
    input_dir = feed(lambda df: job.start(df, str(tmp_path)), "traffic_records")
    assert_same_rows(job.result(), run_sql(streams_sql.STREAM_AQI_SCORING, input_dir))


def test_gold_streamed_from_landing_files_and_bundles_matches_batch(
    spark, tmp_path, gold
):
    warehouse = Warehouse.at(spark, str(tmp_path), str(tmp_path))
    checkpoint = str(tmp_path / "checkpoint")
    for batch_id, batch in enumerate(BATCHES):
        text = envelope("measurements", batch["air_records"], indent=1)
        # The second file is deliberately truncated.
        files = {
            f"air/measurements/{batch_id}.json": text,
            f"traffic/{batch_id}.json": text[:99],
        }
        landing = LandingZone(spark, write_files(tmp_path / "landing", files))
        replay_records(
            frame(spark, "traffic_records", batch["traffic_records"]), SEGMENTS, landing
        )
        tables.maintain_warehouse(
            landing.stream(), warehouse, checkpoint
        ).awaitTermination()
    assert_same_rows(warehouse.gold.read(), gold)
