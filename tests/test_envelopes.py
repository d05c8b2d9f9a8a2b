"""Tests for reading and writing landing files. All malformed JSON here is synthetic."""

import gzip
import json
from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime, timedelta
from multiprocessing import get_context

from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    repeat,
    struct,
    substring,
    to_json,
)

from roadair.operators import decoding, landing_checks
from roadair.operators.envelopes import (
    MEASUREMENTS,
    SEGMENTS,
    extract_landed_records,
    explode_envelopes,
    pack_envelopes,
)
from roadair.operators.extras import with_extra_columns
from roadair.plans import rebuild
from roadair.plans.land import replay_records
from roadair.session import build_session
from roadair.sources.landing import LandingZone, LandingLayout, select_archive_files
from roadair.sources.store import Warehouse
from tests.rows import (
    INF,
    NAN,
    RUN,
    list_data_files,
    envelope,
    frame,
    landed,
    reading,
    sample,
    values,
    write_files,
)

VALID_ENVELOPE = envelope("segments", [sample()])


def test_audit_classifies_every_file_state(spark):
    unreadable = [
        "",
        " ",
        "null",
        "7",
        f"[{VALID_ENVELOPE}]",
        VALID_ENVELOPE[:-1],
        VALID_ENVELOPE[:-2],
        VALID_ENVELOPE.replace('"', "'"),
    ]
    unreadable += [
        VALID_ENVELOPE + suffix
        for suffix in (" x", "}", "]", ",", VALID_ENVELOPE, "," + VALID_ENVELOPE)
    ]
    unreadable += [
        VALID_ENVELOPE + suffix
        for suffix in (',"end of document"] junk', "]}", '],"a":[{}', ",{}]}")
    ]
    unreadable += [
        '{"segments": [NaN]}',
        '{"a": tru, "segments": [1]}',
        '{"segments": 5, }',
    ]
    empty = ["{}", '{"segments": []}', '{"segments": null}', '{"segments": {"a": 1}}']
    empty += ['{"segments": "[1]"}', '{"Segments": [1]}']
    stray_paths = [
        "traffic/a.json.tmp",
        "traffic/held/a.json",
        "traffic/a.JSON",
        "air/a.json",
    ]
    files = {
        **{f"traffic/unreadable{n}.json": text for n, text in enumerate(unreadable)},
        **{f"traffic/empty{n}.json": text for n, text in enumerate(empty * 2)},
        **dict.fromkeys(
            [*stray_paths, "traffic/ok1.json", "traffic/ok2.json"], VALID_ENVELOPE
        ),
        "traffic/ok3.json": "\n"
        + envelope("segments", ["µ", 2], indent=2, ensure_ascii=False),
    }
    audit = landing_checks.audit_files(landed(spark, files)).collect()

    assert len(audit) == len(files)
    for row in audit:
        name = row.path.removeprefix("landing/")
        assert (
            row.state == "stray"
            if name in stray_paths
            else name.startswith(f"traffic/{row.state}")
        )
        assert row.size_bytes == len(files[name].encode())
        assert row.records == {"ok1": 1, "ok2": 1, "ok3": 2}.get(name[8:11], 0)
        assert row.copy_of == ("landing/traffic/ok1.json" if "ok2" in name else None)
    assert explode_envelopes(landed(spark, files), SEGMENTS).count() == 4


def test_type_mismatch_nulls_only_the_affected_field(spark):
    elements = [
        {
            "location_id": 7,
            "value": 12,
            "date": {"utc": "t"},
            "coordinates": {"latitude": 1.5e0},
        },
        {
            "location_id": "7",
            "value": "12",
            "date": "t",
            "coordinates": {"latitude": 2},
        },
        {"value": True, "date": {"utc": "é"}, "coordinates": [1, 2]},
        {
            "value": {"value": 3},
            "Value": 4,
            "location_id": 8,
            "coordinates": {"latitude": "NaN"},
        },
        None,
        5,
        {"value": 1e-7},
    ]
    files_df = landed(
        spark, {"air/measurements/a.json": envelope("measurements", elements)}
    )
    columns = ("position", "location_id", "value", "date.utc", "coordinates.latitude")
    assert values(explode_envelopes(files_df, MEASUREMENTS), *columns) == [
        (0, "7", 12.0, "t", 1.5),
        (1, "7", None, None, 2.0),
        (2, None, None, "é", None),
        (3, "8", None, None, None),
        (4, None, None, None, None),
        (5, None, None, None, None),
        (6, None, 1e-7, None, None),
    ]


def test_integers_are_parsed_from_any_numeric_notation(spark):
    def parse_literals(kind, path: str, field: str, literals: str) -> list:
        elements = ",".join(f'{{"{field}":{literal}}}' for literal in literals.split())
        files_df = landed(spark, {f"{path}/a.json": f'{{"{kind.name}":[{elements}]}}'})
        return [
            value
            for _, value in values(explode_envelopes(files_df, kind), "position", field)
        ]

    ids = parse_literals(
        MEASUREMENTS, "air/measurements", "location_id", '4.1e3 1e7 41.0 1e22 1.5 "4.0"'
    )
    assert ids == ["4100", "10000000", "41", str(10**22), "1.5", "4.0"]
    assert parse_literals(SEGMENTS, "traffic", "hour", '8e0 8.0 8.5 1e12 "8"') == [
        8,
        8,
        None,
        None,
        None,
    ]


def read_huge_files(folder: str) -> tuple[list, list]:
    """Write two large files and return their (state, record count) pairs and parsed hours.

    One is a truncated 65 MiB file; the other is valid but exceeds the VARIANT size limit.
    """
    spark = build_session("local[1]", {"spark.driver.memory": "4g"})
    element = concat(lit('{"hour":1,"shape":"'), repeat(lit("x"), 1 << 20), lit('"},'))
    for name, n_elements, suffix in (("cut", 65, ""), ("huge", 130, "{}]}")):
        elements = repeat(element, (col("id") + n_elements).cast("int"))
        spark.range(1).select(
            lit(f"landing/traffic/{name}.json").alias("path"),
            concat(lit('{"segments":['), elements, lit(suffix)).alias("content"),
        ).write.parquet(folder, mode="append")
    files_df = select_archive_files(spark.read.parquet(folder))
    states = values(landing_checks.with_file_state(files_df), "state", "records")
    return states, values(explode_envelopes(files_df, SEGMENTS), "hour")


def test_large_files_are_classified_and_parsed(tmp_path):
    # Use a separate process so the result does not depend on the shared session's heap.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        states, hours = pool.submit(read_huge_files, str(tmp_path)).result()
    assert states == [("ok", 131), ("unreadable", 0)]
    assert hours == [None, *[1] * 130]


def test_bundle_count_is_independent_of_input_partitions(spark, tmp_path):
    rows = [reading(run_ts=f"2024010{n % 3 + 1}T{n:06d}") for n in range(90)]
    envelopes_df = pack_envelopes(
        frame(spark, "air_records", rows), MEASUREMENTS
    ).repartition(30)
    LandingZone(spark, str(tmp_path)).append(envelopes_df, MEASUREMENTS)
    assert len(list_data_files(tmp_path)) == 3


def test_extra_fields_beyond_column_limit_are_preserved(spark):
    extra_fields = {f"m{n:04d}": n for n in range(1001)}
    files_df = landed(
        spark, {"traffic/a.json": envelope("segments", [sample(**extra_fields)])}
    )
    row = (
        with_extra_columns(extract_landed_records(files_df, SEGMENTS), most_columns=20)
        .first()
        .asDict()
    )
    promoted_fields = {
        name: value for name, value in row.items() if name in extra_fields
    }
    assert len(promoted_fields) == 20
    assert promoted_fields | json.loads(row["extras"]) == extra_fields


def test_duplicate_json_key_keeps_last_value_in_new_session(spark):
    files_df = landed(
        spark.newSession(), {"traffic/a.json": '{"segments": [{"hour": 1, "hour": 2}]}'}
    )
    assert values(explode_envelopes(files_df, SEGMENTS), "hour") == [2]


def test_schema_drift_counts_fields_by_type(spark):
    elements = [
        {"hour": 1, "x": None},
        {"hour": 1.5, "x": [1]},
        {"Hour": {}},
        "text",
        [{"hour": 1}],
    ]
    files = {
        "traffic/a.json": envelope("segments", elements),
        "traffic/b.json": envelope(
            "segments", [{"hour": 2, "x": False}, {"hour": "2"}]
        ),
    }
    assert values(
        landing_checks.detect_schema_drift(landed(spark, files)).drop("feed")
    ) == [
        ("Hour", "object", 1, 1, False),
        ("hour", "number", 3, 2, True),
        ("hour", "string", 1, 1, True),
        ("x", "array", 1, 1, False),
        ("x", "boolean", 1, 1, False),
        ("x", "null", 1, 1, False),
    ]


def test_inferred_fields_propagate_to_silver(spark, tmp_path):
    extra_fields = {
        "flags": ["a"],
        "qa.level": 1,
        "mixed": 1,
        "AQI": 5,
        "day": "Mon",
        "_id": {"a b": 1},
    }
    air_records = [
        {**reading("1"), **extra_fields},
        {**reading("2"), "qa.level": 2.5, "mixed": "x", "nothing": None},
        reading("3", value="error"),
    ]
    files = {
        "air/measurements/a.json": envelope("measurements", air_records),
        "traffic/a.json": envelope("segments", [sample(roadClass=3, flags=True)]),
    }
    base_warehouse = Warehouse.at(spark, str(tmp_path), str(tmp_path))
    assert (
        rebuild.rebuild_from_landing(landed(spark, files), base_warehouse).joined == 1
    )
    wide_warehouse = rebuild.write_wide_silver(base_warehouse)

    columns = (
        "value",
        "`qa.level`",
        "mixed",
        "flags",
        "extra_AQI",
        "extra_day",
        "extra__id",
    )
    assert values(wide_warehouse.air.read(), *columns) == [
        (10.0, 1.0, "1", ["a"], 5, "Mon", {"a b": 1}),
        (10.0, 2.5, "x", None, None, None, None),
    ]
    traffic_df = wide_warehouse.silver_rows().filter("feed = 'traffic'")
    assert values(traffic_df, "roadClass", "traffic_flags") == [(3, True)]


def test_envelope_size_is_capped_even_for_duplicate_rows(spark):
    rows = [reading()] * 95 + [reading(city=None)] * 12 + [reading(run_ts="other")]
    envelopes = pack_envelopes(
        frame(spark, "air_records", rows).repartition(2), MEASUREMENTS, 10
    ).collect()
    assert sum(len(row.measurements) for row in envelopes) == len(rows)
    for row in envelopes:
        assert 1 <= len(row.measurements) <= 10
        assert {element.city for element in row.measurements} == {row.city}


def test_replay_round_trips_exactly_and_preserves_existing_files(spark, tmp_path):
    rows = [reading(value=value) for value in (0.1 + 0.2, NAN, -INF, None)]
    rows += [
        reading(location_name='Žel "x"\n 😀'),
        {"run_ts": "../odd"},
        *[reading()] * 2500,
    ]
    records_df = frame(spark, "air_records", rows).coalesce(1)
    existing_files = {
        "air/measurements/old.json": envelope("measurements", [reading()], indent=1)
    }
    landing = LandingZone(spark, write_files(tmp_path, existing_files))

    summary_df = replay_records(records_df, MEASUREMENTS, landing)

    assert values(summary_df) == [
        ("air", "../odd", 1, 1, 1),
        ("air", RUN, 2505, 3, 1000),
    ]
    bundles_df = landing.bundles(MEASUREMENTS)
    assert records_df.exceptAll(
        bundles_df.select(inline("measurements"), "run_ts")
    ).isEmpty()
    assert extract_landed_records(landing.read(), MEASUREMENTS).count() == len(rows) + 1


def test_directory_read_matches_archive_read(spark, tmp_path):
    files = {
        "traffic/a b+c.json": envelope("segments", [sample()], indent=2),
        "traffic/b.json.tmp": VALID_ENVELOPE,
        "traffic/held/c.json": VALID_ENVELOPE,
        "air/locations/d.json": envelope("locations", [{"id": 1}]),
    }
    landing = LandingZone(spark, write_files(tmp_path / "landing zone", files))
    expected_df = landed(spark, files).withColumn(
        "path", substring("path", len("landing/") + 1, 99)
    )
    assert values(landing.read()) == values(expected_df)

    now = datetime.now(UTC)
    assert landing.read_since(now - timedelta(minutes=5)).count() == len(files)
    assert landing.read_since(now + timedelta(minutes=5)).isEmpty()

    custom_landing = LandingZone(
        spark, landing.path, LandingLayout(segments="traffic/held")
    )
    assert values(explode_envelopes(custom_landing.read(), SEGMENTS), "path") == [
        "traffic/held/c.json"
    ]


def test_replayed_records_are_compressed_on_disk(spark, tmp_path):
    rows = [reading(str(n // 100), n % 100) for n in range(2000)]
    landing = LandingZone(spark, str(tmp_path))
    replay_records(frame(spark, "air_records", rows), MEASUREMENTS, landing)
    (bundle,) = list_data_files(tmp_path)
    assert bundle.stat().st_size < len(envelope("measurements", rows)) / 10

    bundle.with_name("part-plain.json").write_bytes(
        gzip.decompress(bundle.read_bytes())
    )
    assert extract_landed_records(landing.read(), MEASUREMENTS).count() == 2 * len(rows)


def test_high_volume_day_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [reading(run_ts=f"20240101T{n:06d}") for n in range(90)]
    landing = LandingZone(session, str(tmp_path))
    landing.append(
        pack_envelopes(frame(session, "air_records", rows), MEASUREMENTS), MEASUREMENTS
    )
    assert len(list_data_files(tmp_path)) > 4
    assert landing.bundles(MEASUREMENTS).count() == len(rows)


def test_record_serializes_identically_with_and_without_extra_fields(spark):
    numbers = {
        "a": INF,
        "b": -INF,
        "c": NAN,
        "d": 0.1 + 0.2,
        "e": 1e300,
        "f": 10.0,
        "g": None,
    }
    record = struct(
        *(lit(value).cast("double").alias(name) for name, value in numbers.items())
    )
    merged_columns = (
        decoding.merge_extra_fields(record, lit(text).cast("string"))
        for text in (None, '{"x":1}')
    )
    without_extras, with_extras = map(
        json.loads, spark.range(1).select(*map(to_json, merged_columns)).first()
    )
    assert without_extras | {"x": 1} == with_extras
