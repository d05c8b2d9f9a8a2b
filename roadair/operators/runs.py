"""Assemble captured responses into envelopes and determine the outcome of each run.

A run is one ingestion of one feed for one area. Runs succeed or fail independently. Each
envelope has a deterministic `envelope_id`, so writes can be idempotent across retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unix_micros,
)

from roadair.functions import geo, times
from roadair.operators import decoding, requests, responses
from roadair.operators.envelopes import (
    MAX_RECORDS_PER_ENVELOPE,
    LOCATIONS,
    MEASUREMENTS,
    SEGMENTS,
)
from roadair.operators.frames import first_matching_reason
from roadair.schemas import EXTRAS, MEASUREMENT, RUN_KEY, TRAFFIC_RECORD
from roadair.session import materialize

OK = "ok"


@dataclass(frozen=True)
class AirRuns:
    """Air run `outcomes` (one row per run) and the envelopes to write.

    `sizes` holds the `records` count and `location_id` of each measurement envelope.
    """

    outcomes: DataFrame
    manifests: DataFrame
    measurements: DataFrame
    sizes: DataFrame


@dataclass(frozen=True)
class TrafficRuns:
    """Traffic run `outcomes` (one row per run) and the envelopes to write."""

    outcomes: DataFrame
    segments: DataFrame

    @property
    def sizes(self) -> DataFrame:
        """The number of `records` in each envelope."""
        return self.segments.select(
            *RUN_KEY, array_size(SEGMENTS.name).alias("records")
        )


def _outcome(failure_conditions: dict[str, Column]) -> Column:
    return coalesce(first_matching_reason(failure_conditions), lit(OK)).alias("outcome")


def _envelope_id_columns(*part_columns: str) -> list[Column]:
    """Build the columns identifying an envelope; `part_columns` distinguish it within its run."""
    return [
        col("area_id"),
        col("run_at"),
        concat_ws("-", "area_id", unix_micros("run_at"), *part_columns).alias(
            "envelope_id"
        ),
        times.format_run_stamp(col("run_at")).alias("run_ts"),
    ]


def assemble_air_runs(
    areas: DataFrame, sites: DataFrame, air_pages: DataFrame
) -> AirRuns:
    """Assemble each air run from the pages captured for its city's sites.

    A run with locations produces a manifest, plus measurements if none of its fetches failed.
    Each non-empty page becomes one envelope, so a run is never collected into a single task.
    A successful run with no results gets one empty envelope. Extra provider fields are preserved.
    """
    pages = materialize(responses.decode_pages(air_pages))
    locations = requests.site_locations(sites)
    cities = sites.select("city").distinct().withColumn("has_locations", lit(True))
    known_areas = areas.select("area_id", "city", lit(True).alias("known")).join(
        cities, "city", "left"
    )
    fetches = materialize(
        responses.summarize_fetches(pages)
        .join(known_areas, "area_id", "left")
        .join(locations, ["location_id", "city"], "left")
    )
    belongs_to_run = col("location_name").isNotNull()

    outcomes = fetches.groupBy(*RUN_KEY, "city").agg(
        _outcome(
            {
                "unknown_area": count("known") == 0,
                "no_locations": count("has_locations") == 0,
                "failed_fetch": bool_or(col("failed") & belongs_to_run),
            }
        ),
        bool_or(col("has_results") & belongs_to_run).alias("has_results"),
    )
    manifests = outcomes.join(_collect_sites_by_city(sites), "city").select(
        *_envelope_id_columns(), "city", LOCATIONS.name
    )

    valid_fetches = fetches.filter(belongs_to_run).join(
        fetches.filter(col("failed") & belongs_to_run), RUN_KEY, "left_anti"
    )
    location_columns = [
        col("location_id").cast("string").alias("location_id"),
        "location_name",
        "city",
    ]

    def enrich_result(result: Column) -> Column:
        record = struct(
            *location_columns, *(result[name].alias(name) for name in MEASUREMENT.names)
        )
        return decoding.merge_extra_fields(record, result[EXTRAS])

    non_empty_pages = pages.filter(array_size("results") > 0)
    # Count before the join to avoid shuffling the results a second time.
    counts = non_empty_pages.withColumn("records", array_size("results")).drop(
        "results"
    )
    sizes = responses.get_successful_pages(counts, valid_fetches).select(
        *responses.FETCH_KEY, "records"
    )
    successful_pages = responses.get_successful_pages(non_empty_pages, valid_fetches)
    records = transform("results", enrich_result).alias(MEASUREMENTS.name)
    measurements = successful_pages.select(
        *_envelope_id_columns("location_id", "page"), "city", records
    )
    empty_runs = outcomes.filter((col("outcome") == OK) & ~col("has_results"))
    empty_envelopes = empty_runs.select(
        *_envelope_id_columns(), "city", array().alias(MEASUREMENTS.name)
    )
    run_outcomes = outcomes.select(*RUN_KEY, "outcome")
    return AirRuns(
        run_outcomes, manifests, measurements.unionByName(empty_envelopes), sizes
    )


def _collect_sites_by_city(sites: DataFrame) -> DataFrame:
    """Collect each city's site ids and names into a sorted array for its manifest."""
    site_array = sort_array(collect_set(struct("id", "name"))).alias(LOCATIONS.name)
    return sites.filter(col("city").isNotNull()).groupBy("city").agg(site_array)


def stamp_traffic_samples(flows: DataFrame) -> DataFrame:
    """Convert flows to traffic records, deriving cell and time from `lat`, `lon` and `run_at`."""
    run_at = col("run_at")
    return flows.withColumns(
        {
            "station_id": geo.collector_cell_key(col("lat"), col("lon")),
            "hour": times.utc_hour(run_at),
            "captured_at": times.format_iso_instant(run_at),
        }
    ).withColumnsRenamed({"lat": "sample_lat", "lon": "sample_lon"})


def assemble_traffic_runs(
    areas: DataFrame, flow_responses: DataFrame, grid_steps: int = requests.GRID_STEPS
) -> TrafficRuns:
    """Assemble each traffic run from the responses for its area's grid points."""
    grid = requests.build_sample_grid(areas, grid_steps)
    flows = responses.decode_flow_responses(flow_responses).join(
        grid, ["area_id", "lat", "lon"]
    )
    point_index = col("lat_step") * (grid_steps + 1) + col("lon_step")
    sample = struct(struct(*TRAFFIC_RECORD.names).alias("declared"), EXTRAS)
    records = transform(
        sort_array(collect_list(sample)),
        lambda element: decoding.merge_extra_fields(
            element["declared"], element[EXTRAS]
        ),
    )
    parts = materialize(
        stamp_traffic_samples(flows)
        .groupBy(*RUN_KEY, floor(point_index / MAX_RECORDS_PER_ENVELOPE).alias("part"))
        .agg(records.alias(SEGMENTS.name))
    )

    bbox_flags = requests.with_parsed_bbox(areas).select(
        "area_id", col("box").isNull().alias("bad_box")
    )
    outcomes = (
        flow_responses.select(*RUN_KEY)
        .unionByName(parts.select(*RUN_KEY, "part"), allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(count("part").alias("envelopes"))
        .join(bbox_flags, "area_id", "left")
        .select(
            *RUN_KEY,
            _outcome(
                {
                    "unknown_area": col("bad_box").isNull(),
                    "bad_box": col("bad_box"),
                    "no_segments": col("envelopes") == 0,
                }
            ),
        )
    )
    hour = times.utc_hour(col("run_at")).alias("hour")
    return TrafficRuns(
        outcomes, parts.select(*_envelope_id_columns("part"), hour, SEGMENTS.name)
    )


def run_status(runs: AirRuns | TrafficRuns) -> DataFrame:
    """Return the `outcome` and output `records` count for each run of a feed."""
    feed_name = MEASUREMENTS.feed if isinstance(runs, AirRuns) else SEGMENTS.feed
    return (
        runs.outcomes.unionByName(runs.sizes, allowMissingColumns=True)
        .groupBy(lit(feed_name).alias("feed"), *RUN_KEY)
        .agg(
            F.max("outcome").alias("outcome"),
            coalesce(F.sum("records"), lit(0)).alias("records"),
        )
    )


def feed_status(air: AirRuns, traffic: TrafficRuns) -> DataFrame:
    """Union the `run_status` of both feeds."""
    return run_status(air).unionByName(run_status(traffic))


def record_counts(runs: AirRuns | TrafficRuns) -> DataFrame:
    """Count the `records` of each successful run at `level` 'run' and, for air, 'location'.

    Every location of an air run is included; those without records have a count of 0.
    """
    successful_runs = run_status(runs).filter(col("outcome") == OK)
    feed_run_key = ["feed", *RUN_KEY]
    run_totals = successful_runs.select(
        *feed_run_key,
        lit("run").alias("level"),
        lit(None).cast("long").alias("location_id"),
        lit(None).cast("string").alias("location_name"),
        "records",
    )
    if not isinstance(runs, AirRuns):
        return run_totals
    fetch_totals = runs.sizes.groupBy(*responses.FETCH_KEY).agg(
        F.sum("records").alias("records")
    )
    location_totals = (
        successful_runs.join(runs.manifests, RUN_KEY)
        .select(*feed_run_key, inline(LOCATIONS.name).alias("location_id", "name"))
        .join(fetch_totals, responses.FETCH_KEY, "left")
        .select(
            *feed_run_key,
            lit("location"),
            "location_id",
            coalesce("name", col("location_id").cast("string")),
            coalesce("records", lit(0)),
        )
    )
    return run_totals.union(location_totals)
