"""Traffic-only analytics: delays, road closures and congested corridors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    lower,
    rint,
    timestamp_micros,
    try_divide,
    unix_micros,
    xxhash64,
)

from roadair.functions import times
from roadair.functions.indices import JAM_CONGESTION_THRESHOLD
from roadair.functions.numeric import is_finite, normalise_negative_zero
from roadair.operators.cleansing import parse_traffic
from roadair.operators.components import connected_components
from roadair.operators.frames import with_group_aggregates
from roadair.operators.quantiles import exact_quantiles
from roadair.operators.spells import merge_intervals
from roadair.session import materialize


def travel_time_reliability(valid_samples: DataFrame) -> DataFrame:
    """Compute median and p95 travel time relative to free flow, by cell and rush-hour flag."""
    current = col("currentTravelTime")
    free_flow = col("freeFlowTravelTime")
    travel_times = valid_samples.filter(
        is_finite(current, free_flow) & (current > 0) & (free_flow > 0)
    ).withColumns(
        {
            "ratio": try_divide(current, free_flow),
            "mean_delay_s": greatest(current - free_flow, lit(0.0)),
        }
    )
    group_key = ["station_id", "is_rush_hour"]
    quantiles = {"median_ratio": 0.5, "p95_ratio": 0.95}
    summary = exact_quantiles(
        travel_times,
        group_key,
        "ratio",
        quantiles,
        spread_by=["run_ts", "ratio"],
        means=["mean_delay_s"],
    )
    return summary.select(
        *group_key, col("rows").alias("samples"), "mean_delay_s", *quantiles
    )


def closure_intervals(records: DataFrame, max_gap_hours: int = 2) -> DataFrame:
    """Return the intervals during which each sampled point was reported closed.

    Uses raw records because closed roads have zero speed and are dropped during cleansing. An
    interval ends when the road is reported open or the gap between reports exceeds `max_gap_hours`.
    """
    point_key = ["sample_lat", "sample_lon"]
    closure_flag = lower("roadClosure")
    valid_records = records.filter(
        is_finite(*map(col, point_key)) & closure_flag.isin("true", "false")
    )
    observations = (
        parse_traffic(valid_records)
        .filter(col("captured_at").isNotNull())
        .groupBy(*point_key, unix_micros("captured_at").alias("start"))
        .agg(bool_or(closure_flag == "true").alias("closed"))
        .withColumns({"end": col("start"), "observations": lit(1)})
    )
    intervals = merge_intervals(
        observations,
        point_key,
        max_gap=max_gap_hours * times.MICROS_PER_HOUR,
        block_size=times.MICROS_PER_HOUR // 4,
        totals={"observations": F.sum},
        alike=["closed"],
    )
    return intervals.filter("closed").select(
        *point_key,
        timestamp_micros("start").alias("first_seen"),
        timestamp_micros("end").alias("last_seen"),
        "observations",
    )


def congested_corridors(
    segments: DataFrame, min_congestion: float = JAM_CONGESTION_THRESHOLD
) -> DataFrame:
    """Group congested segments sharing endpoints into corridors, keyed by minimum segment id."""
    speed = col("currentSpeed")
    free_flow = col("freeFlowSpeed")

    def build_node_id(endpoint: int) -> Column:
        return concat_ws(
            ",",
            *(
                normalise_negative_zero(col(f"{axis}{endpoint}"))
                for axis in ("lat", "lon")
            ),
        )

    all_finite = is_finite(
        *map(col, ("lat1", "lon1", "lat2", "lon2")), speed, free_flow
    )
    congested = segments.filter(
        all_finite & (speed > 0) & (speed <= free_flow * (1 - min_congestion))
    ).select(
        "segment_id",
        build_node_id(1).alias("a"),
        build_node_id(2).alias("b"),
        xxhash64(rint("lat1"), rint("lon1")).alias("tile"),
    )
    components = connected_components(
        congested.hint("rebalance", "tile").sortWithinPartitions("tile")
    )
    members = congested.join(components, col("a") == col("node")).select(
        "segment_id", "component"
    )
    return with_group_aggregates(
        materialize(members),
        ["component"],
        {"corridor_id": F.min("segment_id"), "corridor_segments": count("*")},
        spread_by=["segment_id"],
    ).drop("component")
