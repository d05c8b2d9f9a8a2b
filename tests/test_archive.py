"""Tests for archiving captured responses, landed record counts and extra provider fields."""

import json

import pytest

from roadair.operators.envelopes import (
    MEASUREMENTS,
    RECORD_KINDS,
    extract_landed_records,
)
from roadair.operators.gold import build_gold_from_records
from roadair.operators.landing_checks import audit_files
from roadair.plans.archive import archive_landing, land_and_archive
from roadair.plans.land import replay_records
from roadair.queries import collection, landed
from roadair.queries.tables import refresh_with_provider_fields
from roadair.queries.tables_sql import COLLECT_TO_CATALOG
from roadair.sources.landing import LandingZone, read_archive
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    at,
    envelope,
    frame,
    reading,
    sample,
    values,
    write_files,
    write_inputs,
)

FIRST = "20240101T000000_1"
SECOND = "20240101T010000_1"


def answer(response_id: int, run_at, body: dict, **request) -> dict:
    metadata = {"response_id": response_id, "area_id": 1, "run_at": run_at}
    return {**metadata, "status": 200, "body": json.dumps(body), **request}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write two air runs in the same second, an empty one an hour later, and a traffic run."""
    record = {
        **reading(),
        "qa": {"ok": True},
        "note": 'a "b"',
        "aqi": 1,
        "AQI": 1e16,
        "no": None,
    }
    del record["run_ts"]
    request = {"location_id": 1, "page": 1, "page_limit": 9}
    flow_body = {"flowSegmentData": {"currentSpeed": 9, "frc": "FRC2", "hour": 23}}
    uploads = {
        "traffic/old.json": envelope("segments", [sample(), sample(9, lanes=[1, 2.5])]),
        "traffic/held/old.json": "{",
        f"air/locations/{SECOND}_locations.json": "cut sho",
    }
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        areas=[{"area_id": 1, "city": "Ashby", "bbox": "1,1,2,2"}],
        sites=[{"id": 1, "name": "", "city": "Ashby"}, {"id": 2, "city": "Ashby"}],
        air_pages=[
            answer(
                1,
                at(),
                {"results": [record, {**record, "value": 1, "loser": 1}]},
                **request,
            ),
            answer(2, at(microseconds=5), {"results": [{}]}, **request),
            answer(3, at(1), {"results": []}, **request),
        ],
        flow_responses=[answer(1, at(), flow_body, lat=1.0, lon=1.0)],
        landing_files=[
            {"path": f"landing/{path}", "modified_at": at(), "content": content}
            for path, content in uploads.items()
        ],
    )


def test_each_run_is_archived_under_its_landing_path(spark, inputs):
    assert values(
        landed.landing_archive(spark, inputs), "path", "is_new", "state", "records"
    ) == [
        (f"landing/air/locations/{FIRST}_locations.json", True, "ok", 2),
        (f"landing/air/locations/{SECOND}_locations.json", False, "unreadable", 0),
        (f"landing/air/measurements/{FIRST}_measurements.json", True, "ok", 3),
        (f"landing/air/measurements/{SECOND}_measurements.json", True, "empty", 0),
        (f"landing/traffic/{FIRST}_traffic.json", True, "ok", 1),
        ("landing/traffic/held/old.json", False, "stray", 0),
        ("landing/traffic/old.json", False, "ok", 2),
    ]


def test_archive_matches_landing_zone_and_is_idempotent(spark, inputs, tmp_path):
    uploads = {"traffic/a.json": envelope("segments", [sample()], indent=1)}
    landing = LandingZone(spark, write_files(tmp_path / "landing", uploads))
    replay_df = frame(
        spark, "air_records", [reading(), reading(city="Burton"), {"run_ts": "../x"}]
    )
    replay_records(replay_df, MEASUREMENTS, landing)
    archive = str(tmp_path / "archive")

    assert land_and_archive(spark, inputs, landing.path, archive) == 9
    assert archive_landing(landing, archive) == 0
    files_df = read_archive(spark, archive)
    assert set(values(audit_files(files_df), "state")) == {"ok", "empty"}
    for kind in RECORD_KINDS:
        archived_df, landed_df = (
            extract_landed_records(df, kind) for df in (files_df, landing.read())
        )
        assert sorted(map(str, archived_df.collect())) == sorted(
            map(str, landed_df.collect())
        )


def test_gold_from_archive_matches_full_refresh(spark, tables, tmp_path):
    landing = str(tmp_path / "landing")
    archive = str(tmp_path / "archive")
    land_and_archive(spark, tables, landing, archive, f"{tables}/landing_files.parquet")
    record_dfs = (
        extract_landed_records(read_archive(spark, archive), kind)
        for kind in RECORD_KINDS
    )
    assert_same_rows(
        build_gold_from_records(*record_dfs), run_sql(COLLECT_TO_CATALOG, tables)
    )


def test_empty_runs_and_locations_have_zero_counts(spark, inputs):
    counts_df = collection.landed_record_counts(spark, inputs)
    assert values(counts_df, "feed", "run_at", "level", "location_name", "records") == [
        *(
            ("air", run_at, *row)
            for run_at, n in ((at(), 2), (at(microseconds=5), 1), (at(1), 0))
            for row in (("location", "", n), ("location", "2", 0), ("run", None, n))
        ),
        ("traffic", at(), "run", None, 1),
    ]


def test_provider_fields_of_deduplicated_records_reach_silver_via_refresh_and_merge(
    spark, inputs
):
    provider_fields_df = refresh_with_provider_fields(spark, inputs)
    assert values(
        provider_fields_df, "feed", "source_id", "hour", "member", "value"
    ) == [
        ("air", "1", 8, "AQI", "10000000000000000"),
        ("air", "1", 8, "note", 'a "b"'),
        ("air", "1", 8, "qa", '{"ok":true}'),
        ("traffic", "1.0_1.0", 0, "frc", "FRC2"),
        ("traffic", "51.51_-0.13", 8, None, None),
        ("traffic", "51.51_-0.13", 9, "lanes", "[1,2.5]"),
    ]


def test_bundled_records_are_archived_verbatim(spark, tmp_path):
    records = '[{"value":1.50,"city":"Žel \\"x\\"","qa":{"z":[1,null],"a":1E2}},{}]'
    prefix = '{"envelope_id":"1","area_id":1,"run_ts":"20240101T000000","measurements":'
    bundle = {"air/measurements/run_date=20240101/part-0.json": prefix + records + "}"}
    files_df = LandingZone(spark, write_files(tmp_path, bundle)).run_files(MEASUREMENTS)
    assert values(files_df, "content") == [
        '{"run_ts":"20240101T000000","city":null,"measurements":' + records + "}"
    ]
