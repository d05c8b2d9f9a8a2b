"""Spatial proximity search using equi-joins.

A grid index prunes the candidate pairs before an exact distance filter, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    try_divide,
    when,
)

from roadair.functions.geo import METRES_PER_DEGREE
from roadair.functions.numeric import clamp
from roadair.operators.frames import skew_join, with_group_aggregates
from roadair.session import materialize, run_concurrently

# Candidates within this tolerance of the minimum distance are treated as ties.
TIE_M = 0.001

# A box with more points than this is subdivided before point-to-candidate distances are computed.
POINTS_PER_BOX = 64

# A box with more candidates than this is joined in slices, one per task, to mitigate skew.
CANDIDATES_PER_SLICE = 16_384

# Maximum subdivision depth. Each split is 4x4, so at this depth a box is smaller than `TIE_M`.
_MOST_SPLITS = 12

# Pad bounds by this factor so that rounding errors cannot exclude a match.
_SLACK = 1.001


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands, divided into buckets about twice the search radius on each side.

    One side of a join is assigned to its bucket with `place`. The other is replicated to every
    bucket within its search radius. Each matching pair then shares exactly one `bucket` join key.
    """

    reach_m: float

    def place(self, points: DataFrame, wrap: bool) -> DataFrame:
        """Add the `bucket` of `lat` and `lon`, and the offsets `up` and `across` within it."""
        row = self._row(col("lat"))
        column = self._column(clamp(col("lon"), -180.0, 180.0))
        indexed = self._in_band(points, floor(row)).withColumns(
            {"column": floor(column), "up": row - floor(row), "across": column % 1}
        )
        return self._numbered(indexed, wrap)

    def around_points(self, points: DataFrame, lat: Column, lon: Column) -> DataFrame:
        """Replicate points to all buckets in range, including across the antimeridian and poles."""
        margin = least(self._margin(), lit(180.0))
        first = floor(self._column(lon - margin))
        last = floor(self._column(lon + margin))
        columns = sequence(first, least(last, first + col("columns") - 1))
        replicated = self._in_bands(points, lat, lat).withColumn(
            "column", explode(columns)
        )
        return self._numbered(replicated, wrap=True)

    def along_segments(self, segments: DataFrame) -> DataFrame:
        """Replicate line segments to the buckets along their path, not their whole bounding box."""
        lat1, lon1, lat2, lon2 = map(col, ("lat1", "lon1", "lat2", "lon2"))

        def interpolate_lon(band_offset: float, default_fraction: float) -> Column:
            lat = (col("band") + band_offset) * 2 * self._reach
            fraction = coalesce(
                try_divide(lat - lat1, lat2 - lat1), lit(default_fraction)
            )
            return lon1 + clamp(fraction, 0.0, 1.0) * (lon2 - lon1)

        edge_lons = interpolate_lon(-0.5, default_fraction=0.0), interpolate_lon(
            1.5, default_fraction=1.0
        )
        bounds = (
            least(*edge_lons) - self._margin(),
            greatest(*edge_lons) + self._margin(),
        )
        columns = sequence(
            *(floor(self._column(clamp(lon, -180.0, 180.0))) for lon in bounds)
        )
        banded = self._in_bands(segments, least(lat1, lat2), greatest(lat1, lat2))
        return self._numbered(banded.withColumn("column", explode(columns)), wrap=False)

    @property
    def _reach(self) -> float:
        return self.reach_m * _SLACK / METRES_PER_DEGREE

    def _row(self, lat: Column) -> Column:
        return clamp(lat, -90.0, 90.0) / (2 * self._reach)

    def _column(self, lon: Column) -> Column:
        return (lon + 180) / 360 * col("columns")

    def _margin(self) -> Column:
        """Return the band's maximum search radius in degrees of longitude, infinite near a pole."""
        sine = math.sin(math.radians(self._reach))
        degrees = F.degrees(asin(sine / col("least_cosine")))
        return when(col("least_cosine") > sine, degrees).otherwise(math.inf)

    def _in_band(self, df: DataFrame, band: Column) -> DataFrame:
        max_abs_lat = least(
            (F.abs(col("band") + 0.5) + 0.5) * 2 * self._reach, lit(90.0)
        )
        num_columns = greatest(floor(col("least_cosine") * 180 / self._reach), lit(1))
        return (
            df.withColumn("band", band)
            .withColumn("least_cosine", cos(radians(max_abs_lat)))
            .withColumn("columns", num_columns)
        )

    def _in_bands(self, df: DataFrame, min_lat: Column, max_lat: Column) -> DataFrame:
        first = self._row(min_lat - self._reach)
        last = self._row(max_lat + self._reach)
        return self._in_band(df, explode(sequence(floor(first), floor(last))))

    def _numbered(self, df: DataFrame, wrap: bool) -> DataFrame:
        column = pmod("column", "columns") if wrap else col("column")
        bucketed = df.withColumn("bucket", col("band") * 2**32 + column)
        return bucketed.drop("band", "least_cosine", "columns", "column")


def nearest(
    points: DataFrame,
    candidates: DataFrame,
    distance_m: Column,
    reach_m: float,
    tie_breakers: Sequence[str],
    points_per_box: int = POINTS_PER_BOX,
    candidates_per_slice: int = CANDIDATES_PER_SLICE,
) -> DataFrame:
    """Find each point's nearest candidate within `reach_m`, omitting points that have none.

    Ties are resolved by the lowest `tie_breakers`. Dense buckets are repeatedly subdivided into
    boxes, and each box keeps only the candidates that could be nearest to a location inside it. At
    the leaf level, each point is its own box. This avoids a cross join of points and candidates in
    dense areas. Sparse boxes are resolved immediately, regardless of the depth of the others.

    Args:
        points: distinct `lat` and `lon` pairs, indexed with `Grid.place`.
        candidates: rows replicated to the buckets of the same grid.
        distance_m: expression for the distance from `lat` and `lon` to a candidate.
    """
    points, candidates = run_concurrently(
        points.sparkSession,
        lambda: materialize(points),
        lambda: materialize(candidates.withColumnRenamed("bucket", "parent")),
    )
    candidate_cols = [name for name in candidates.columns if name != "parent"]

    def prune_candidates(boxes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join each box to its parent's candidates, keeping only possible nearest neighbours."""

        def join_candidates(boxes: DataFrame) -> DataFrame:
            return skew_join(
                candidates, boxes, ["parent"], candidate_cols, candidates_per_slice
            )

        min_distances = (
            join_candidates(boxes)
            .groupBy(boxes.columns)
            .agg(F.min(distance_m).alias("least"))
        )
        upper_bound = least(_box_distance_margin(col("least")) + TIE_M, lit(reach_m))
        return join_candidates(materialize(min_distances)).filter(
            distance_m <= _box_distance_margin(upper_bound)
        )

    leaf_dfs, point_count = [], col("crowd")
    for depth in range(_MOST_SPLITS + 1):
        points = points.withColumn("parent", _box_key(depth))
        box_counts = points.groupBy("parent").agg(count("*").alias("crowd"))
        if (
            depth == _MOST_SPLITS
            or box_counts.filter(point_count > points_per_box).isEmpty()
        ):
            break
        with_counts = with_group_aggregates(
            points, ["parent"], {"crowd": count("*")}, ["lat", "lon"]
        )
        with_counts = materialize(with_counts)
        leaf_dfs.append(
            prune_candidates(
                _outlines(with_counts.filter(point_count <= points_per_box)), candidates
            )
        )
        points = with_counts.filter(point_count > points_per_box).drop("crowd")
        child_candidates = prune_candidates(
            _outlines(points, _box_key(depth + 1)), candidates
        )
        candidates = materialize(
            child_candidates.select(col("box").alias("parent"), *candidate_cols)
        )
    leaf_dfs.append(prune_candidates(_outlines(points), candidates))

    matches = reduce(DataFrame.unionByName, (df.drop("parent") for df in leaf_dfs))
    best_match = F.min(struct(*tie_breakers, distance_m.alias("distance_m"))).alias(
        "winner"
    )
    return (
        matches.groupBy("lat", "lon").agg(best_match).select("lat", "lon", "winner.*")
    )


def _box_key(depth: int) -> Column:
    """Return the key of the box containing a point at the given subdivision depth."""
    indices = [floor(col(axis) * 4**depth).alias(axis) for axis in ("up", "across")]
    return struct("bucket", *indices) if depth else col("bucket")


def _outlines(points: DataFrame, box: Column | None = None) -> DataFrame:
    """Compute each box's centre (`lat`, `lon`), `radius_m` and longitude distortion (`stretch`).

    If `box` is omitted, each point is treated as its own box.
    """
    box = struct("lat", "lon") if box is None else box
    half_span = {axis: (F.max(axis) - F.min(axis)) / 2 for axis in ("lat", "lon")}
    cosine = F.abs(cos(radians("lat")))
    max_cosine = F.max(cosine) + radians(half_span["lat"])
    min_cosine = greatest(F.min(cosine) - radians(half_span["lat"]), lit(1e-30))
    return points.groupBy("parent", box.alias("box")).agg(
        *((F.min(axis) + half_span[axis]).alias(axis) for axis in half_span),
        (
            hypot(half_span["lat"], half_span["lon"] * max_cosine)
            * METRES_PER_DEGREE
            * _SLACK
        ).alias("radius_m"),
        (max_cosine / min_cosine).alias("stretch"),
    )


def _box_distance_margin(distance_m: Column) -> Column:
    """Return an upper bound on a distance when moving between a box's centre and its points."""
    return distance_m * col("stretch") + col("radius_m")
