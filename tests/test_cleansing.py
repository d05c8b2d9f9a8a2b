import random
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from roadair.functions.indices import AqiBand
from roadair.operators import cleansing, quality
from roadair.operators.cleansing import CleaningRules, clean_air, clean_traffic
from roadair.operators.gold import build_gold_from_records, join_feeds
from tests.compare import assert_same_rows
from tests.rows import DAY, INF, NAN, at, frame, reading, sample, values


def test_builds_expected_gold_from_raw_records(spark):
    air = [
        reading("1", 8.25, 6.0),
        reading("1", 8.75, 12.0),
        reading("2", 8.25, 35.4, 51.509, -0.131),
        reading("2", 8.5, 1500.0, 51.509, -0.131),
        reading("1", 12, 55.4),
        reading("3", 8, 20.0, 51.52, 0.01),
        reading("1", "n/a", 9.0),
    ]
    traffic = [sample(8.1, 40), sample(8.75, 30), sample(12.1, 70), sample(13.1, 0)]
    gold_df = build_gold_from_records(
        frame(spark, "air_records", air), frame(spark, "traffic_records", traffic)
    )
    assert values(gold_df) == [
        ("51.51_-0.13", DAY, 8, 75.0, 23.7, 100.0, 2, 30.0, 0.5, True, 1),
        ("51.51_-0.13", DAY, 12, 150.0, 55.4, 150.0, 1, 70.0, 0.0, False, 1),
    ]


def test_deduplication_applies_tie_breakers_in_priority_order(spark):
    duplicate_pairs = {
        "time": (reading(when=8.5, run_ts="1"), reading(when=8, run_ts="2")),
        "run": (reading(value=1, run_ts="2"), reading(value=2, run_ts="1")),
        "value": (reading(value=2, lat=1), reading(value=1, lat=2)),
        "NaN is highest": (reading(lat=NAN, lon=1), reading(lat=90, lon=2)),
        "null is lowest": (reading(lon=-5, city="A"), reading(lon=None, city="B")),
        "code points": (reading(city="Åre"), reading(city="zoo", unit="z")),
    }
    rows = [
        {**row, "location_id": name, "location_name": rank}
        for name, pair in duplicate_pairs.items()
        for row, rank in zip(pair, ("first", "second"))
    ]
    deduplicated_df = clean_air(frame(spark, "air_records", rows))
    assert values(deduplicated_df, "location_name") == ["first"] * len(duplicate_pairs)


def test_clean_traffic_preserves_landed_hour_and_tolerates_invalid_timestamps(spark):
    rows = [
        sample(captured_at="2024-01-01T00:30:00+01:00", hour=24),
        sample(speed=20, captured_at="unknown"),
        sample(speed=25, captured_at=None),
    ]
    silver_df = clean_traffic(frame(spark, "traffic_records", rows))
    assert values(silver_df, "date_key", "hour", "captured_at", "currentSpeed") == [
        (None, 8, None, 25),
        (date(2023, 12, 31), 24, at(-0.5), 30),
    ]


@pytest.fixture(scope="module")
def dirty():
    """Generate low-cardinality air and traffic records with many ties and invalid values."""
    choice = random.Random(3).choice
    air = [
        reading(
            choice(["1", "2", "02", None]),
            choice([8, 8.5, 9, 33, "", None]),
            choice([0.0, 12.0, 40.0, 1000.0, 1000.1, -1.0, NAN, None]),
            choice([51.511, 51.509, 51.52, NAN, None]),
            city=choice(["Ashby", "ASHBY", None]),
            run_ts=choice(["1", "2"]),
        )
        for _ in range(400)
    ] + [{"run_ts": "1"}]
    traffic = [
        sample(
            choice([8, 8.5, 9, 33]),
            choice([10.0, 70.0, 0.0, -1.0, INF, NAN, None]),
            choice(["51.51_-0.13", "51.52_-0.13", None]),
            freeFlowSpeed=choice([60.0, 0.0, NAN, None]),
            confidence=choice([1.0, None]),
            hour=choice([8, 9, None]),
        )
        for _ in range(400)
    ]
    return air, traffic


def test_gold_is_unaffected_by_duplicates_row_order_and_column_pruning(spark, dirty):
    air, traffic = dirty
    baseline_df = build_gold_from_records(
        frame(spark, "air_records", air), frame(spark, "traffic_records", traffic)
    )
    rebuilt_df = join_feeds(
        clean_air(frame(spark, "air_records", air[::-1] + air[:99]).repartition(5)),
        clean_traffic(
            frame(spark, "traffic_records", traffic[::-1] * 2).repartition(3)
        ),
    )
    assert not baseline_df.isEmpty()
    assert_same_rows(baseline_df, rebuilt_df)


def test_quarantine_contains_exactly_the_rejected_records(spark, dirty):
    air = frame(spark, "air_records", dirty[0])
    traffic = frame(spark, "traffic_records", dirty[1])
    rejected_air = quality.rejected_air(air)
    rejected_traffic = quality.suspect_traffic(traffic).filter("rejected")
    assert rejected_air.count() + cleansing.valid_air(air).count() == len(dirty[0])
    assert rejected_traffic.count() + cleansing.valid_traffic(traffic).count() == len(
        dirty[1]
    )
    assert cleansing.valid_air(rejected_air).isEmpty()
    assert cleansing.valid_traffic(rejected_traffic).isEmpty()


def test_undeclared_columns_pass_through(spark):
    records_df = frame(spark, "air_records", [reading()])
    silver_df = clean_air(
        records_df.withColumn("qa.grade", explode(lit(["b", "c", "a"])))
    )
    assert values(silver_df, "`qa.grade`") == ["c"]


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules(
        pm25_range=(0.0, 2000.0),
        aqi_bands=(AqiBand(upper=INF, start=0.0, base=0.0, slope=0.5),),
        rush_hours=(12,),
        cell_places=1,
        rekey_traffic=True,
        any_iso_air_time=True,
    )
    air_df = frame(
        spark, "air_records", [reading(when="2024-01-01T13:00:00+01:00", value=1500.0)]
    )
    traffic_df = frame(spark, "traffic_records", [sample(12, cell=None)])
    gold_df = build_gold_from_records(air_df, traffic_df, rules)
    assert values(gold_df, "station_id", "avg_aqi", "is_rush_hour") == [
        ("51.5_-0.1", 750, True)
    ]
