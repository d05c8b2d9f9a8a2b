import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col

from roadair.functions import geo, indices, times
from roadair.functions.numeric import is_finite, pearson
from roadair.schemas import DOUBLE, INT, STRING, TIMESTAMP, struct
from roadair.session import create_small_dataframe
from tests.rows import INF, NAN, at


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to scalars or tuples of same-typed args."""

    def apply_function(function, data_type, inputs):
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        columns = [f"x{i}" for i in range(len(rows[0]))]
        input_df = create_small_dataframe(
            spark, rows, struct(**dict.fromkeys(columns, data_type))
        )
        return (
            input_df.select(function(*map(col, columns)))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return apply_function


@pytest.fixture
def check(evaluate):
    def assert_cases(function, data_type, cases: dict):
        assert dict(zip(cases, evaluate(function, data_type, cases))) == cases

    return assert_cases


def test_aqi_at_breakpoints_and_midpoints(check):
    breakpoints = {
        0: 0,
        12: 50,
        35.4: 100,
        55.4: 150,
        150.4: 200,
        250.4: 300,
        250.5: 300,
        1000: 300,
    }
    midpoints = {6: 25, 23.7: 75, 45.4: 125, 102.9: 175, 200.4: 250}
    check(
        indices.pm25_to_aqi,
        DOUBLE,
        {**breakpoints, **midpoints, 20: 67.1, None: None, NAN: None},
    )


def test_aqi_is_non_decreasing(evaluate):
    aqi_values = evaluate(
        indices.pm25_to_aqi, DOUBLE, [step / 20 for step in range(6000)]
    )
    assert aqi_values == sorted(aqi_values)
    assert (aqi_values[0], aqi_values[-1]) == (0, 300)


def test_congestion_index(check):
    uncongested = dict.fromkeys([(70, 60), (30, 0), (30, None), (30, NAN)], 0)
    congested = {(30, 60): 0.5, (20, 60): 0.6667, (30, -60): 1.5}
    check(indices.congestion_index, DOUBLE, congested | uncongested)


def test_rush_hour_flag(check):
    off_peak = dict.fromkeys([6, 10, 16, 20, 31, None], False)
    check(
        indices.is_rush_hour, INT, {**dict.fromkeys([7, 9, 17, 19], True), **off_peak}
    )


def test_is_finite(check):
    not_finite = dict.fromkeys([NAN, INF, -INF, None], False)
    check(is_finite, DOUBLE, {1e308: True, -0.0: True, **not_finite})


def test_cell_key(check):
    cases = {
        (51.5074, -0.1276): "51.51_-0.13",
        (46.235, -0.0037): "46.24_0.0",
        (51.525, -0.125): "51.53_-0.13",
        (10, 99.999): "10.0_100.0",
        (2e7, 1e-9): "20000000.0_0.0",
        (None, 1.5): "1.5",
        (1.5, INF): "1.5",
        (NAN, None): "",
    }
    check(geo.cell_key, DOUBLE, cases)


def test_cell_key_rounding_of_ties(evaluate):
    def round_half_up(x):
        return float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0.0

    points = [(step / 1000, (step + 46_000) / 1000) for step in range(-1500, 1500)]
    assert evaluate(geo.cell_key, DOUBLE, points) == [
        f"{round_half_up(lat)}_{round_half_up(lon)}" for lat, lon in points
    ]
    assert evaluate(geo.collector_cell_key, DOUBLE, points) == [
        "_".join(str(float(f"{x:.2f}")) for x in point) for point in points
    ]


def test_bbox(check):
    bbox = {"min_lon": -1.0, "min_lat": 0.5, "max_lon": 3.0, "max_lat": 40.0}
    malformed = [
        "",
        None,
        "1,2,3",
        "1,2,3,4,5",
        "1;2;3;4",
        "a,2,3,4",
        "1,,3,4",
        "1d,2,3,4",
    ]
    not_finite = ["NaN,2,3,4", "inf,2,3,4", "1e999,2,3,4"]
    cases = {
        "-1,.5,3.,4e1": bbox,
        " -1 , 0.5,+3, 40 ": bbox,
        **dict.fromkeys(malformed + not_finite),
    }
    check(geo.parse_bbox, STRING, cases)


def test_air_timestamps_require_strict_utc_format(check):
    invalid = [
        "2024-01-01T08:00:00+00:00",
        "2024-01-01T08:00:00.5Z",
        "2024-01-01T08:00:00Z\n",
        " 2024-01-01T08:00:00Z",
        "2024-1-1T8:00:00Z",
        "2024-02-30T08:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "0000-01-01T00:00:00Z",
        "",
        None,
    ]
    check(
        times.parse_utc_seconds,
        STRING,
        {"2024-01-01T08:00:00Z": at(8), **dict.fromkeys(invalid)},
    )


def test_traffic_timestamps_accept_any_iso_instant(check):
    equivalent_times = [
        "08:00:00",
        "08:00:00Z",
        "08:00",
        "08:00Z",
        "06:00:00-02:00",
        "09:30:00+0130",
    ]
    cases = {
        **{f"2024-01-01T{time_str}": at(8) for time_str in equivalent_times},
        "2024-01-01T00:30:00.123456+01:00": at(-0.5, microseconds=123456),
        **dict.fromkeys(
            ["2024-01-01", "2024", "08:00:00", "now", "2024-02-30T08:00:00", "", None]
        ),
    }
    check(times.parse_iso_instant, STRING, cases)


def test_parse_run_stamp(check):
    invalid = ["20240230T000000", "2024-01-01T08:00:00Z", "20240101T0800", None]
    check(
        times.parse_run_stamp,
        STRING,
        {"20240101T080000": at(8), **dict.fromkeys(invalid)},
    )


def test_timestamps_are_formatted_and_bucketed_in_utc(check):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 5, 900, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    expected = {
        times.format_run_stamp: ("20240310T023005", "19691231T235959"),
        times.format_utc_seconds: ("2024-03-10T02:30:05Z", "1969-12-31T23:59:59Z"),
        times.format_iso_instant: (in_dst_gap.isoformat(), before_epoch.isoformat()),
        times.utc_date: (date(2024, 3, 10), date(1969, 12, 31)),
        times.utc_hour: (2, 23),
    }
    for function, (first, second) in expected.items():
        check(
            function, TIMESTAMP, {in_dst_gap: first, before_epoch: second, None: None}
        )


def test_cyclical_hour_encoding(evaluate):
    hours = [0, 6, 12, 30]
    points = evaluate(
        lambda hour: array(*times.cyclical_hour(hour).values()), INT, hours
    )
    assert points[:3] == [
        pytest.approx(point, abs=1e-12) for point in ([0, 1], [1, 0], [0, -1])
    ]
    assert points[3] == points[1]


def test_distances(evaluate):
    metres_per_degree = math.radians(geo.EARTH_RADIUS_M)
    arc_distances = evaluate(
        geo.great_circle_m, DOUBLE, [(0, 179.5, 0, -179.5), (90, 0, -90, 7)]
    )
    assert arc_distances == pytest.approx([metres_per_degree, 180 * metres_per_degree])
    beside_segment = (0, 0, 1, -1, 1, 1)
    beyond_endpoint = (0, 0, 0, 2, 0, 5)
    zero_length = (0, 0, 3, 4, 3, 4)
    planar_distances = evaluate(
        geo.point_to_segment_m, DOUBLE, [beside_segment, beyond_endpoint, zero_length]
    )
    assert planar_distances == pytest.approx([111_195, 2 * 111_195, 5 * 111_195])


def test_pearson_uses_complete_pairs_and_ignores_rounding_error(evaluate):
    assert evaluate(pearson, DOUBLE, [(1, 4), (2, 2), (99, None)]) == [
        pytest.approx(-1)
    ]
    assert evaluate(pearson, DOUBLE, [(1, 0.1 + 0.2), (2, 0.3)]) == [None]
