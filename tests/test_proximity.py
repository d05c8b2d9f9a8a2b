"""Compare bucketed joins with brute-force results, including at the poles and the antimeridian."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from roadair.operators import proximity, spatial
from roadair.schemas import AIR_SILVER, DOUBLE, TRAFFIC_SILVER, struct
from roadair.session import create_small_dataframe
from tests.rows import INF, NAN, at, frame, keys, values

ENDPOINT_COLUMNS = ("lat1", "lon1", "lat2", "lon2")


def winner(distances: dict, max_distance: float):
    limit = min(max_distance, min(distances.values()) + 1e-3)
    tied = [
        (candidate, distance)
        for candidate, distance in distances.items()
        if distance <= limit
    ]
    return min(tied, default=None)


def distance_to_segment(point, segment) -> float:
    scale = 111_195 * np.array([1, math.cos(math.radians(point[0]))])
    a, b = (
        np.subtract(endpoint, point) * scale for endpoint in (segment[:2], segment[2:])
    )
    fraction = (
        np.clip(-a @ (b - a) / ((b - a) @ (b - a)), 0, 1) if (a != b).any() else 0
    )
    return float(np.linalg.norm(a + fraction * (b - a)))


def great_circle_distance(a, b) -> float:
    vectors = [
        np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        for lat, lon in np.radians([a, b])
    ]
    return 6_371_000 * math.atan2(np.linalg.norm(np.cross(*vectors)), np.dot(*vectors))


@pytest.mark.parametrize("points_per_box", [2, 1000])
def test_nearest_segment(spark, points_per_box):
    uniform = random.Random(1).uniform
    centres = [(0, 0), (46.2, -0.05), (-78, 179.99), (89.995, 10), (95, 200)]
    points = [
        (lat + uniform(-0.02, 0.02), lon + uniform(-0.05, 0.05))
        for lat, lon in centres * 40
    ]
    segments = [
        (lat + uniform(-0.003, 0.003), lon + uniform(-0.01, 0.01)) * 2
        for lat, lon in points[::3]
    ]
    segments += [
        (a, b, a + uniform(-0.01, 0.01), b + uniform(-0.01, 0.01))
        for a, b, *_ in segments
    ]
    dense_points = [(46.2 + uniform(0, 0.002), uniform(0, 0.002)) for _ in range(160)]
    points += dense_points[:80]
    segments += [
        (a, b, a + uniform(0, 2e-4), b + uniform(0, 2e-4)) for a, b in dense_points[80:]
    ]
    segments += [(-3, -4, 3, 4), (46.21, -9, 46.21, 9), (-77, 179.98, -79, 179.98)]
    segments += [(*segment[2:], *segment[:2]) for segment in segments[-20:]] + segments[
        :5
    ]
    rows = [
        {"segment_id": -n, **dict(zip(ENDPOINT_COLUMNS, coords))}
        for n, coords in enumerate(segments)
    ]
    rows += [
        {**rows[0], "segment_id": -999 - n, "lat2": x}
        for n, x in enumerate([None, NAN, INF])
    ]

    result_df = proximity.nearest_segment(
        create_small_dataframe(spark, points, struct(lat=DOUBLE, lon=DOUBLE)),
        frame(spark, "road_segments", rows),
        points_per_box=points_per_box,
    )

    expected = [
        (*point, best[0], pytest.approx(best[1], abs=1e-6))
        for point in sorted(points)
        if (
            best := winner(
                {
                    -n: distance_to_segment(point, coords)
                    for n, coords in enumerate(segments)
                },
                250,
            )
        )
    ]
    assert 50 < len(expected) < len(points)
    assert values(result_df, "lat", "lon", "segment_id", "distance_m") == expected


def generate_random_points(
    seed: int, points_per_region: int
) -> list[tuple[float, float]]:
    uniform = random.Random(seed).uniform
    return [
        point
        for _ in range(points_per_region)
        for point in (
            (uniform(-0.06, 0.06), uniform(-0.06, 0.06)),
            (uniform(60, 60.05), uniform(-0.1, 0.1) % 360 - 180),
            (uniform(89.96, 90), uniform(-180, 180)),
            (uniform(-45.003, -45), uniform(9, 9.003)),
        )
    ]


@pytest.fixture(scope="module")
def feeds(spark):
    probes = generate_random_points(1, 12) + [(30.0, 30.01), (30.0, 29.99)]
    sensors = generate_random_points(2, 20) + [
        (30.0, 30.0),
        (90.0, 0.0),
        (60.02, 180.0),
        probes[0],
        probes[0],
    ]
    air = [
        {
            "location_id": f"{n:03}",
            "lat": lat,
            "lon": lon,
            "value": n,
            "measured_at_utc": at(8),
        }
        for n, (lat, lon) in enumerate(sensors)
    ]
    air = [{**row, **keys(8)} for row in air]
    air += [
        {**air[0], **keys(hour), "measured_at_utc": at(hour), "lat": lat}
        for hour, lat in [(7, 5.0), (9, NAN), (10, 91.0), (11, None)]
    ]
    traffic = [
        {"station_id": f"{n:03}", "sample_lat": lat, "sample_lon": lon, **keys(8)}
        for n, (lat, lon) in enumerate([*probes, (30.0, 390.0), (None, 0.0)])
    ]
    return (
        sensors,
        probes,
        frame(spark, AIR_SILVER, air),
        frame(spark, TRAFFIC_SILVER, traffic),
    )


@pytest.mark.parametrize("points_per_box", [2, 1000])
def test_nearest_probe(feeds, points_per_box):
    sensors, probes, air_df, traffic_df = feeds
    nearest = [
        winner({p: great_circle_distance(sensor, p) for p in probes}, 2000)
        for sensor in sensors
    ]
    assert None in nearest
    matched_df = proximity.sensor_nearest_probe(
        air_df, traffic_df, points_per_box=points_per_box
    )
    assert [row[1:] for row in values(matched_df)] == [
        (
            (*sensor, *best[0], pytest.approx(best[1], abs=1e-4))
            if best
            else (*sensor, None, None, None)
        )
        for sensor, best in zip(sensors, nearest)
    ]


def test_interpolation(feeds):
    sensors, probes, air_df, traffic_df = feeds
    expected = []
    for probe_id, probe in enumerate(probes):
        distances = np.array(
            [great_circle_distance(sensor, probe) for sensor in sensors]
        )
        if len(neighbours := np.flatnonzero(distances <= 2000)):
            estimate = np.average(
                neighbours, weights=np.maximum(distances[neighbours], 10) ** -2
            )
            expected.append(
                (f"{probe_id:03}", len(neighbours), pytest.approx(estimate))
            )
    estimates_df = proximity.interpolate_pm25(air_df, traffic_df)
    assert values(estimates_df, "station_id", "sensors", "estimated_pm25") == expected


def test_as_of_join(spark):
    rng = random.Random(4)
    sample_times = [at(rng.randrange(200) / 2) for _ in range(30)] + [
        at(23.5),
        at(48),
        at(48),
    ]
    samples = [
        {"station_id": "a", "captured_at": ts, "hour": n, "currentSpeed": n}
        for n, ts in enumerate([*sample_times, None])
    ]
    times = [
        at(step / 2, seconds=offset) for step in range(210) for offset in (-1, 0, 1)
    ]
    readings = [
        {"station_id": cell, "measured_at_utc": time} for cell in "ab" for time in times
    ]

    joined_df = proximity.asof_join_traffic(
        frame(spark, AIR_SILVER, readings), frame(spark, TRAFFIC_SILVER, samples)
    )

    def get_speed_as_of(time):
        recent = [
            (t, n)
            for n, t in enumerate(sample_times)
            if t <= time <= t + timedelta(hours=3)
        ]
        return max(recent)[1] if recent else None

    assert values(joined_df, "station_id", "measured_at_utc", "currentSpeed") == [
        (cell, time, get_speed_as_of(time) if cell == "a" else None)
        for cell in "ab"
        for time in times
    ]


def test_subdivides_only_dense_buckets_and_supports_candidate_slicing(
    spark, monkeypatch
):
    uniform = random.Random(4).uniform
    sparse_points = [(10.0 + n, 5.0) for n in range(30)]
    points = sparse_points + [
        (46.2 + uniform(0, 4e-4), uniform(1e-3, 14e-4)) for _ in range(100)
    ]
    segments = [
        {"segment_id": n, **dict(zip(ENDPOINT_COLUMNS, point * 2))}
        for n, point in enumerate(points)
    ]
    sparse_counts = []
    original_outlines = spatial._outlines

    def outlines_spy(points, *box):
        sparse_counts.append(points.filter("lat < 45").count())
        return original_outlines(points, *box)

    monkeypatch.setattr(spatial, "_outlines", outlines_spy)
    monkeypatch.setattr(spatial.nearest, "__defaults__", (spatial.POINTS_PER_BOX, 10))
    result_df = proximity.nearest_segment(
        create_small_dataframe(spark, points, struct(lat=DOUBLE, lon=DOUBLE)),
        frame(spark, "road_segments", segments),
    )
    assert values(result_df, "segment_id", "lat", "lon") == [
        (n, *p) for n, p in enumerate(points)
    ]
    assert len(sparse_counts) > 2 and sparse_counts[0] == sum(sparse_counts) == len(
        sparse_points
    )
