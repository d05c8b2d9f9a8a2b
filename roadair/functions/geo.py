"""Grid cells, bounding boxes and distances. Angles are in degrees and distances in metres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    call_function,
    concat_ws,
    cos,
    get,
    hypot,
    lit,
    radians,
    regexp_replace,
    rint,
    sin,
    split,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from roadair.functions.numeric import clamp, is_finite

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0

# Two decimal places give a cell size of about 1 km.
CELL_DECIMAL_PLACES = 2

BBOX_CORNERS = ("min_lon", "min_lat", "max_lon", "max_lat")
_TRAILING_ZEROS = r"(?<=\d)0+(?=_|$)"
_DECIMAL_NUMBER = r"\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*"


def snap_to_grid(coordinate: Column, places: int = CELL_DECIMAL_PLACES) -> Column:
    """Round a coordinate's decimal representation half away from zero; null if not finite."""
    return coordinate.try_cast(f"decimal(38, {places})")


def cell_key(lat: Column, lon: Column, places: int = CELL_DECIMAL_PLACES) -> Column:
    """Return the grid cell key for a position, e.g. `46.24_0.0`.

    A missing coordinate is omitted along with the separator.
    """
    if places < 1:
        raise ValueError(f"a cell needs at least one decimal place, got {places}")
    padded_key = concat_ws("_", snap_to_grid(lat, places), snap_to_grid(lon, places))
    return regexp_replace(padded_key, _TRAILING_ZEROS, "")


def collector_cell_key(lat: Column, lon: Column) -> Column:
    """Return the traffic feed's cell key, which rounds the binary value and keeps signed zero.

    (46.235, -0.0037) gives `46.23_-0.0`, whereas `cell_key` gives `46.24_0.0`. New runs keep this
    format so that each road's key stays consistent with previously landed data.
    """
    parts = (call_function("format_number", value, lit("0.0#")) for value in (lat, lon))
    return concat_ws("_", *parts)


def is_complete_cell(cell: Column) -> Column:
    """Check whether a `cell_key` contains both coordinates."""
    return cell.contains("_")


def cell_grid_indices(
    cell: Column, places: int = CELL_DECIMAL_PLACES
) -> tuple[Column, Column]:
    """Return the grid row and column of a complete cell key. Adjacent cells differ by one."""
    lat, lon = (substring_index(cell, "_", side).try_cast("double") for side in (1, -1))
    return rint(lat * 10**places), rint(lon * 10**places)


def is_valid_lat_lon(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def parse_bbox(text: Column) -> Column:
    """Parse `min_lon,min_lat,max_lon,max_lat` into a struct; null if malformed or not finite."""
    parts = split(text, ",")
    corners = {
        name: get(parts, i).try_cast("double") for i, name in enumerate(BBOX_CORNERS)
    }
    is_well_formed = text.rlike("^" + ",".join([_DECIMAL_NUMBER] * 4) + r"\z")
    return when(
        is_well_formed & is_finite(*corners.values()),
        struct(*(value.alias(name) for name, value in corners.items())),
    )


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_ecef_m(lat: Column, lon: Column) -> Column:
    """Convert a position to spherical ECEF `x`, `y` and `z` for efficient pairwise distances."""
    parallel_radius = EARTH_RADIUS_M * cos(radians(lat))
    return struct(
        (parallel_radius * cos(radians(lon))).alias("x"),
        (parallel_radius * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_M * sin(radians(lat))).alias("z"),
    )


def chord_distance_m(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance between two `to_ecef_m` positions."""
    dx, dy, dz = (a[axis] - b[axis] for axis in "xyz")
    return sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_arc_m(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_M * asin(chord / (2 * EARTH_RADIUS_M))


def arc_to_chord_m(arc: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc / (2 * EARTH_RADIUS_M))


def point_to_segment_m(
    lat: Column, lon: Column, lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Compute the point-to-segment distance in a planar projection centred on the point."""
    lon_scale = METRES_PER_DEGREE * cos(radians(lat))
    x = (lon1 - lon) * lon_scale
    y = (lat1 - lat) * METRES_PER_DEGREE
    dx = (lon2 - lon1) * lon_scale
    dy = (lat2 - lat1) * METRES_PER_DEGREE
    segment_fraction = clamp(
        try_divide(-(x * dx + y * dy), dx * dx + dy * dy), 0.0, 1.0
    )
    return hypot(x + segment_fraction * dx, y + segment_fraction * dy)
