"""Test gap filling, sensor versioning and model drift on hand-crafted rows."""

import numpy as np
import pytest

from roadair.models.drift import drift_report
from roadair.models.features import FEATURES, TARGET
from roadair.models.linear import LinearModel, Term
from roadair.operators.cleansing import clean_air
from roadair.operators.series import fill_gaps, sensor_versions
from roadair.schemas import DOUBLE, struct
from tests.rows import at, frame, reading, values

# Hours from `at(0)` to the next epoch-aligned week boundary.
WEEK_END = 72


def silver(spark, readings):
    return clean_air(frame(spark, "air_records", readings))


def test_fills_only_short_gaps_including_across_block_boundaries(spark):
    observed = {
        WEEK_END - 2: 10.0,
        WEEK_END + 2: 30.0,
        WEEK_END + 7: 8.0,
        WEEK_END + 9: 4.0,
    }
    readings = [reading("1", hour + 0.5, value) for hour, value in observed.items()] * 2
    interpolated = {
        WEEK_END - 1: 15.0,
        WEEK_END: 20.0,
        WEEK_END + 1: 25.0,
        WEEK_END + 8: 6.0,
    }
    series = sorted((observed | interpolated).items())
    assert values(
        fill_gaps(silver(spark, [*readings, reading("2", WEEK_END + 4)]))
    ) == [
        *(("1", at(hour), value, hour in interpolated) for hour, value in series),
        ("2", at(WEEK_END + 4), 10.0, False),
    ]


def test_versions_span_gaps_and_reverted_attributes_create_new_version(spark):
    history = [
        (0, "Mill", 1.0),
        (1, None, 2.0),
        (2, "Other", None),
        (900, "Mill", 1.0),
        (901, "mill", 1.0),
        (902, "mill", 2.0),
        (2000, "Mill", 1.0),
    ]
    readings = [
        reading("1", hour, location_name=name, lat=lat) for hour, name, lat in history
    ]
    columns = (
        "version",
        "location_name",
        "valid_from",
        "valid_to",
        "readings",
        "change",
    )
    assert values(sensor_versions(silver(spark, readings)), *columns) == [
        (1, "Mill", at(0), at(901), 2, "first"),
        (2, "mill", at(901), at(902), 1, "renamed"),
        (3, "mill", at(902), at(2000), 1, "moved"),
        (4, "Mill", at(2000), None, 1, "both"),
    ]


def test_mobile_sensor_has_contiguous_versions(spark):
    readings = [
        reading("1", hour, location_name="Bus", lat=float(hour % 2))
        for hour in range(400)
    ]
    assert values(
        sensor_versions(silver(spark, readings)), "version", "valid_to", "change"
    ) == [
        (n, at(n) if n < 400 else None, "moved" if n > 1 else "first")
        for n in range(1, 401)
    ]


def test_drift_matches_numpy(spark):
    columns = (*FEATURES, TARGET)
    rng = np.random.default_rng(3)
    old = rng.normal(size=(60, len(columns))).round(1)
    new = rng.normal(0.7, 2, size=(45, len(columns))).round(1)
    schema = struct(**dict.fromkeys(columns, DOUBLE))
    dfs = [
        frame(spark, schema, (dict(zip(columns, row)) for row in data))
        for data in (old, new)
    ]
    model = LinearModel((Term(FEATURES[0], 0.0, 1.0, 2.0),), 1.0)

    report = {row[0]: row[1:] for row in values(drift_report(*dfs, model))}

    old, new = (
        np.column_stack([data, 1 + 2 * data[:, 0] - data[:, -1]]) for data in (old, new)
    )
    for measure, a, b in zip((*columns, "error"), old.round(6).T, new.round(6).T):
        ks_statistic = max(abs((a <= x).mean() - (b <= x).mean()) for x in [*a, *b])
        assert report[measure] == pytest.approx(
            (60, 45, a.mean(), b.mean(), a.std(), b.std(), ks_statistic)
        )
    untrained_report_df = drift_report(*dfs, LinearModel()).filter("measure = 'error'")
    assert values(untrained_report_df) == [
        ("error", 0, 0, None, None, None, None, None)
    ]
