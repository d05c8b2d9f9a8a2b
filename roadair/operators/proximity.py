"""Spatial and temporal proximity joins between sensors, probe points and roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
)

from roadair.functions import geo, times
from roadair.functions.numeric import is_finite
from roadair.operators.frames import skew_join, split_into_overlapping_blocks
from roadair.operators.spatial import POINTS_PER_BOX, Grid, nearest
from roadair.schemas import CELL_HOUR_KEY
from roadair.session import materialize

SEGMENT_RADIUS_M = 250.0
SENSOR_RADIUS_M = 2_000.0
MIN_WEIGHTING_DISTANCE_M = 10.0

_POSITION_COLUMNS = ["lat", "lon"]
_PROBE_COLUMNS = ["sample_lat", "sample_lon"]
_SEGMENT_ENDPOINT_COLUMNS = ["lat1", "lon1", "lat2", "lon2"]


def nearest_segment(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float = SEGMENT_RADIUS_M,
    points_per_box: int = POINTS_PER_BOX,
) -> DataFrame:
    """Join each point (`lat`, `lon`) to its nearest road segment; unmatched points are dropped."""
    grid = Grid(radius_m)
    segment = struct(
        "segment_id", *segments.drop("segment_id", *_SEGMENT_ENDPOINT_COLUMNS).columns
    )
    unique_segments = (
        segments.filter(is_finite(*map(col, _SEGMENT_ENDPOINT_COLUMNS)))
        .groupBy(*_SEGMENT_ENDPOINT_COLUMNS)
        .agg(F.min(segment).alias("segment"))
    )
    positions = (
        points.filter(is_finite(*map(col, _POSITION_COLUMNS)))
        .select(*_POSITION_COLUMNS)
        .distinct()
    )
    nearest_segments = nearest(
        grid.place(positions, wrap=False),
        grid.along_segments(unique_segments),
        geo.point_to_segment_m(
            *map(col, _POSITION_COLUMNS + _SEGMENT_ENDPOINT_COLUMNS)
        ),
        radius_m,
        ["segment"],
        points_per_box,
    )
    matched = points.join(materialize(nearest_segments), _POSITION_COLUMNS)
    return matched.select(*points.columns, "segment.*", "distance_m")


def sensor_nearest_probe(
    air_silver: DataFrame,
    samples: DataFrame,
    radius_m: float = SENSOR_RADIUS_M,
    points_per_box: int = POINTS_PER_BOX,
) -> DataFrame:
    """Return each sensor's latest position and nearest probe point (null if beyond `radius_m`)."""
    grid = Grid(radius_m)
    sensors = materialize(
        air_silver.filter(geo.is_valid_lat_lon(*map(col, _POSITION_COLUMNS)))
        .groupBy("location_id")
        .agg(
            *(max_by(axis, "measured_at_utc").alias(axis) for axis in _POSITION_COLUMNS)
        )
    )
    probes = (
        samples.filter(geo.is_valid_lat_lon(*map(col, _PROBE_COLUMNS)))
        .select(*_PROBE_COLUMNS)
        .distinct()
    )
    nearest_probes = nearest(
        grid.place(sensors.select(*_POSITION_COLUMNS).distinct(), wrap=True),
        grid.around_points(probes, *map(col, _PROBE_COLUMNS)),
        geo.great_circle_m(*map(col, _POSITION_COLUMNS + _PROBE_COLUMNS)),
        radius_m,
        _PROBE_COLUMNS,
        points_per_box,
    )
    matched = sensors.join(materialize(nearest_probes), _POSITION_COLUMNS, "left")
    return matched.select(*sensors.columns, *_PROBE_COLUMNS, "distance_m")


def interpolate_pm25(
    air_silver: DataFrame, traffic_silver: DataFrame, radius_m: float = SENSOR_RADIUS_M
) -> DataFrame:
    """Estimate PM2.5 at each road sample by inverse distance weighting of that hour's sensors.

    Each sensor within `radius_m` is weighted by its inverse squared distance, so every such pair
    must be evaluated. Sensors at the same position are pre-aggregated, and the pairs are partially
    aggregated in the join's tasks instead of being shuffled.
    """
    grid = Grid(radius_m)
    hour_keys = ["date_key", "hour"]
    position = list(map(col, _POSITION_COLUMNS))
    probe = list(map(col, _PROBE_COLUMNS))
    sensors = (
        air_silver.filter(geo.is_valid_lat_lon(*position))
        .groupBy(*hour_keys, *_POSITION_COLUMNS)
        .agg(count("*").alias("sensors"), F.sum("value").alias("pm25"))
    )
    sensors = grid.place(sensors, wrap=True).select(
        "bucket",
        *hour_keys,
        "sensors",
        "pm25",
        geo.to_ecef_m(*position).alias("sensor"),
    )
    road_samples = traffic_silver.filter(geo.is_valid_lat_lon(*probe)).select(
        *CELL_HOUR_KEY, *_PROBE_COLUMNS, geo.to_ecef_m(*probe).alias("road")
    )
    road_samples = grid.around_points(road_samples, *probe).drop(*_PROBE_COLUMNS)

    chord_m = geo.chord_distance_m(col("sensor"), col("road"))
    distance_m = greatest(geo.chord_to_arc_m(chord_m), lit(MIN_WEIGHTING_DISTANCE_M))
    weight = 1 / (col("distance_m") * col("distance_m"))
    estimate = F.sum(weight * col("pm25")) / F.sum(weight * col("sensors"))
    return (
        skew_join(
            materialize(sensors),
            road_samples,
            ["bucket", *hour_keys],
            spread_by=["sensor"],
        )
        .filter(chord_m <= geo.arc_to_chord_m(radius_m))
        .withColumn("distance_m", distance_m)
        .groupBy(*CELL_HOUR_KEY)
        .agg(F.sum("sensors").alias("sensors"), estimate.alias("estimated_pm25"))
    )


def asof_join_traffic(
    air_silver: DataFrame, traffic_silver: DataFrame, tolerance_hours: int = 3
) -> DataFrame:
    """As-of join each reading to the latest road sample in its cell within `tolerance_hours`.

    Each sample gets a validity interval during which it is the latest. The intervals do not
    overlap, so a reading matches at most one sample and the readings are shuffled only once.
    """
    hour_us = times.MICROS_PER_HOUR
    day_us = 24 * times.MICROS_PER_HOUR
    tolerance_us = tolerance_hours * hour_us
    captured_us = unix_micros("captured_at")
    day_start_us = col("block") * day_us
    window = Window.partitionBy("station_id", "block").orderBy("captured_at", "hour")
    next_captured_us = lead(captured_us).over(window)

    samples = traffic_silver.filter(col("captured_at").isNotNull())
    intervals = (
        split_into_overlapping_blocks(
            samples, captured_us, day_us, look_back=tolerance_us
        )
        .select(
            col("station_id").alias("cell"),
            "captured_at",
            "currentSpeed",
            "congestion_index",
            greatest(captured_us, day_start_us).alias("since"),
            least(
                captured_us + tolerance_us,
                next_captured_us - 1,
                day_start_us + day_us - 1,
            ).alias("until"),
        )
        .filter(col("since") <= col("until"))
        .withColumn(
            "clock_hour",
            explode(
                sequence(floor(col("since") / hour_us), floor(col("until") / hour_us))
            ),
        )
    )
    measured_us = unix_micros("measured_at_utc")
    join_condition = [
        col("station_id") == col("cell"),
        floor(measured_us / hour_us) == col("clock_hour"),
        measured_us.between(col("since"), col("until")),
    ]
    return air_silver.join(intervals, join_condition, "left").drop(
        "cell", "clock_hour", "since", "until"
    )
