"""Tests for decoding captured responses and landing runs. The malformed bodies are synthetic."""

import json
import logging
import re
from itertools import count

import pytest

from roadair.operators import requests, responses, runs
from roadair.operators.envelopes import (
    LOCATIONS,
    MEASUREMENTS,
    SEGMENTS,
    extract_landed_records,
)
from roadair.plans.land import land_air_runs, land_traffic_runs
from roadair.sources.landing import LandingZone
from tests.rows import (
    DAY,
    at,
    list_data_files,
    frame,
    simulate_uncommitted_write,
    reading,
    values,
)

_response_ids = count()


def page(location_id, page_num, size=0, area=1, run=0, **overrides):
    results = [{"value": 10 * page_num + i} for i in range(size)]
    request = {
        "area_id": area,
        "run_at": at(run),
        "location_id": location_id,
        "page": page_num,
    }
    response = {
        "page_limit": 2,
        "status": 200,
        "body": json.dumps({"results": results}),
    }
    return {"response_id": next(_response_ids), **request, **response, **overrides}


def flow(lat, lon=0.0, data=None, area=1, run=0, **overrides):
    body = json.dumps(
        {"flowSegmentData": {"currentSpeed": 30} if data is None else data}
    )
    request = {"area_id": area, "run_at": at(run), "lat": lat, "lon": lon}
    return {
        "response_id": next(_response_ids),
        **request,
        "status": 200,
        "body": body,
        **overrides,
    }


def test_pagination_handles_last_page_retries_and_failures(spark):
    succeeding = {
        1: (
            [page(1, 1, 2), page(1, 2, 2), page(1, 3, 1), page(1, 4, 2)],
            [10, 11, 20, 21, 30],
        ),
        2: ([page(2, 1, 2), page(2, 2, 0), page(2, 3, status=500)], [10, 11]),
        3: ([page(3, 1, status=429), page(3, 1, 1), page(3, 0, 1)], [10]),
        4: ([page(4, 1, 2), page(4, 2, body='{"results": 3}')], [10, 11]),
        5: ([page(5, 1, 0, page_limit=0), page(5, 2**31 - 1, 2)], []),
    }
    failing = {
        6: [page(6, 1, 1), page(6, 1, 1, status=None)],
        7: [page(7, 1, 2)],
        8: [page(8, 1, 2), page(8, 3, 1)],
        9: [page(9, 2, 2), page(9, 3, 2)],
        10: [page(10, 1, 2), page(10, 2, body='{"results": [')],
        11: [page(11, 1, body="[]")],
        12: [page(12, 0, 1)],
        13: [page(13, 2, 2), page(13, 3, 1)],
    }
    captured = [*(pages for pages, _ in succeeding.values()), *failing.values()]
    pages_df = responses.decode_pages(frame(spark, "air_pages", sum(captured, [])))
    fetches_df = responses.summarize_fetches(pages_df)
    records_df = responses.explode_page_results(
        responses.get_successful_pages(pages_df, fetches_df)
    )

    assert values(fetches_df.filter("failed"), "location_id") == list(failing)
    assert values(fetches_df.filter("location_id IN (8, 9)"), "last_page") == [1, 2]
    assert values(records_df, "location_id", "value") == [
        (location, value)
        for location, (_, expected) in succeeding.items()
        for value in expected
    ]


def test_decodes_only_latest_flow_response_per_request(spark):
    captured = [
        flow(
            1, data={"currentSpeed": "error", "freeFlowSpeed": 50, "roadClosure": False}
        ),
        flow(2, data={"CurrentSpeed": 5, "roadClosure": "True"}),
        flow(3, status=500),
        flow(3, data={}),
        flow(4),
        flow(4, -0.0, status=None),
        flow(5, status=404),
        flow(6, data=[]),
        flow(7, body='{"flowSegmentData": null}'),
        flow(8, body='{"flowSegmentData": {}'),
        flow(9, body=None),
    ]
    decoded_df = responses.decode_flow_responses(
        frame(spark, "flow_responses", captured)
    )
    assert values(
        decoded_df, "lat", "currentSpeed", "freeFlowSpeed", "roadClosure"
    ) == [
        (1, None, 50, "false"),
        (2, None, None, "True"),
        (3, None, None, None),
    ]


def test_quota_usage_reports_first_run_over_limit(spark):
    seconds_and_statuses = [
        (0, 200),
        (0, 404),
        (70, 403),
        (71, None),
        (72, 500),
        (86_400, 200),
    ]
    captured = [
        flow(0, run_at=at(seconds=s), status=status)
        for s, status in seconds_and_statuses
    ]
    usage_df = responses.quota_usage(
        frame(spark, "flow_responses", captured), allowance=3
    )
    assert values(usage_df) == [
        (1, DAY, 4, 5, 1, 1, 1, 2, at(seconds=71)),
        (1, at(24).date(), 1, 1, 1, 0, 0, 0, None),
    ]


def test_request_plan_defaults_to_seven_day_lookback(spark):
    lookbacks = enumerate([0, 2, None, -1, 3651])
    areas = [
        {"area_id": n, "city": "Ashby", "lookback_days": days} for n, days in lookbacks
    ]
    sites = [{"id": 7, "city": "Ashby"}, {"id": 8, "city": "ashby"}, {"id": 9}]
    plan_df = requests.air_request_plan(
        frame(spark, "areas", [*areas, {"area_id": 9}]),
        frame(spark, "sites", sites),
        at(days=9),
    )
    assert values(plan_df, "area_id", "location_name", "date_from") == [
        (area, "7", f"2024-01-{day:02}T00:00:00Z")
        for area, day in enumerate([10, 8, 3, 3, 3])
    ]


def test_measurement_window_bounds_are_inclusive(spark):
    rows = [reading(when=hours) for hours in (-0.01, 0, 168, 168.01)] + [
        reading(parameter="no2")
    ]
    filtered_df = requests.filter_measurement_window(
        frame(spark, "air_records", rows), at(168)
    )
    assert values(filtered_df, "measured_at_utc") == [at(0), at(168)]


@pytest.fixture(scope="module")
def captured(spark):
    areas = [
        {"area_id": 1, "city": "Ashby", "bbox": "-0.0037,46.235,4.9963,46.235"},
        {"area_id": 2, "city": "Nowhere", "bbox": "1,2,3"},
    ]
    sites = [{"id": 1, "name": "", "city": "Ashby"}, {"id": 2, "city": "Ashby"}]
    pages = [
        *(
            page(1, 1, 2),
            page(1, 2, 1),
            page(2, 1, 1),
            page(3, 1, status=500),
            page(4, 1, 1),
        ),
        *(page(1, 1, 1, run=1), page(2, 1, 2, run=1)),
        page(1, 1, 0, run=2),
        page(1, 1, 1, area=2),
        page(1, 1, 1, area=3),
    ]
    flows = [
        flow(46.235, -0.0037, run_at=at(microseconds=5)),
        flow(46.235, 0.5, run=1),
        flow(0, area=2),
        flow(0, area=3),
    ]
    tables = {
        "areas": areas,
        "sites": sites,
        "air_pages": pages,
        "flow_responses": flows,
    }
    return [frame(spark, name, rows) for name, rows in tables.items()]


def test_feed_status_reports_outcome_for_every_run(captured):
    areas, sites, pages, flows = captured
    status_df = runs.feed_status(
        runs.assemble_air_runs(areas, sites, pages),
        runs.assemble_traffic_runs(areas, flows),
    )
    assert values(status_df) == [
        ("air", 1, at(0), "ok", 4),
        ("air", 1, at(1), "failed_fetch", 0),
        ("air", 1, at(2), "ok", 0),
        ("air", 2, at(0), "no_locations", 0),
        ("air", 3, at(0), "unknown_area", 0),
        ("traffic", 1, at(microseconds=5), "ok", 6),
        ("traffic", 1, at(1), "no_segments", 0),
        ("traffic", 2, at(0), "bad_box", 0),
        ("traffic", 3, at(0), "unknown_area", 0),
    ]


def test_landing_rerun_appends_only_missing_data(spark, captured, tmp_path, caplog):
    areas, sites, pages, flows = captured
    landing = LandingZone(spark, str(tmp_path))
    land_air_runs(areas, sites, pages.filter("location_id = 2"), landing)
    initial_files = list_data_files(tmp_path)

    with caplog.at_level(logging.WARNING, "roadair"):
        report = land_air_runs(areas, sites, pages, landing)
    assert (report.landed, report.skipped, report.records) == (2, 3, 4)
    for _ in range(2):
        assert land_traffic_runs(areas, flows, landing).skipped == 3

    assert "failed_fetch" in caplog.text and "no_locations" in caplog.text
    assert initial_files < list_data_files(tmp_path)
    files_df = landing.read()
    assert values(
        extract_landed_records(files_df, MEASUREMENTS), "location_name", "city", "value"
    ) == [
        *(("", "Ashby", value) for value in (10, 11, 20)),
        ("2", "Ashby", 10),
    ]
    expected_sample = ("46.23_-0.0", "2024-01-01T00:00:00.000005+00:00", 0)
    samples_df = extract_landed_records(files_df, SEGMENTS)
    assert (
        values(samples_df, "station_id", "captured_at", "hour") == [expected_sample] * 6
    )
    assert values(landing.bundles(LOCATIONS), "run_ts", "locations.id") == [
        (f"20240101T0{hour}0000", [1, 2]) for hour in range(3)
    ]


def test_landing_rerun_does_not_commit_output_of_killed_job(spark, captured, tmp_path):
    areas, _, _, flows = captured
    completed, killed = (
        LandingZone(spark, str(tmp_path / name)) for name in ("whole", "killed")
    )
    land_traffic_runs(areas, flows, completed)
    simulate_uncommitted_write(
        tmp_path / "whole" / "traffic", tmp_path / "killed" / "traffic"
    )
    land_traffic_runs(areas, flows, killed)
    assert killed.bundles(SEGMENTS).count() == completed.bundles(SEGMENTS).count() == 1


def test_city_with_many_sites_produces_single_manifest(spark, captured):
    sites = frame(spark, "sites", [{"id": n, "city": "Ashby"} for n in range(3500)])
    pages = frame(spark, "air_pages", [page(1, 1)])
    manifests_df = runs.assemble_air_runs(captured[0], sites, pages).manifests
    assert values(manifests_df, "locations.id") == [list(range(3500))]


def test_records_are_counted_without_shuffling_them(spark, capsys):
    air_runs = runs.assemble_air_runs(
        frame(spark, "areas", [{"area_id": 1, "city": "Ashby"}]),
        frame(spark, "sites", [{"id": 1, "city": "Ashby"}]),
        frame(
            spark,
            "air_pages",
            [page(1, 1, size=2), page(1, 2, size=1), page(1, 3, size=2)],
        ),
    )
    air_runs.sizes.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges and not any(
        re.search(r"\bresults#", exchange) for exchange in exchanges
    )
    assert values(air_runs.sizes, "location_id", "records") == [(1, 1), (1, 2)]
