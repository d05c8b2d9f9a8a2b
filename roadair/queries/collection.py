"""Queries for request planning, response parsing and ingestion into the landing zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from roadair.functions import times
from roadair.monitoring import log_findings
from roadair.operators import cleansing, envelopes, proximity, requests, responses, runs
from roadair.plans import land
from roadair.queries.dataset import Dataset
from roadair.schemas import EXTRAS, RUN_KEY, TRAFFIC_RECORD
from roadair.session import materialize, run_concurrently, new_work_dir
from roadair.sources.landing import LandingZone, LandingLayout

# Default `as_of` timestamps for the built-in queries.
NEXT_RUN_AT = datetime(2024, 3, 7, tzinfo=UTC)
WINDOW_END = datetime(2024, 3, 3, tzinfo=UTC)


def locations_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monitoring locations in each area's city."""
    data = Dataset(spark, folder)
    locations = requests.area_locations(data["areas"], data["sites"])
    return locations.select("area_id", "city", "location_id", "location_name")


def air_request_plan(
    spark: SparkSession, folder: str, as_of: datetime = NEXT_RUN_AT
) -> DataFrame:
    """Return the lookback window to request for each location in the next air run."""
    data = Dataset(spark, folder)
    areas, sites = data["areas"], data["sites"]
    unmatched_areas = requests.areas_without_locations(areas, sites).select(
        "area_id", "city"
    )
    log_findings(unmatched_areas, "areas without locations")
    return requests.air_request_plan(areas, sites, as_of)


def run_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each captured run's timestamp, landing paths and, for air runs, request window."""
    data = Dataset(spark, folder)
    run_at = col("run_at")
    air = (
        data["air_pages"]
        .select(*RUN_KEY)
        .distinct()
        .join(data["areas"], "area_id", "left")
    )
    air = air.select(*RUN_KEY, *requests.request_window(run_at, col("lookback_days")))
    traffic = data["flow_responses"].select(*RUN_KEY).distinct()
    traffic = traffic.withColumn("run_ts", times.format_run_stamp(run_at))

    def with_file_paths(df: DataFrame, *kinds: envelopes.EnvelopeKind) -> DataFrame:
        files = array(
            *(struct(lit(kind.name), LandingLayout().file_path(kind)) for kind in kinds)
        )
        return df.select("*", inline(files).alias("kind", "path"))

    return with_file_paths(
        air, envelopes.LOCATIONS, envelopes.MEASUREMENTS
    ).unionByName(
        with_file_paths(traffic, envelopes.SEGMENTS), allowMissingColumns=True
    )


def measurement_window(
    spark: SparkSession, folder: str, as_of: datetime = WINDOW_END
) -> DataFrame:
    """Return unvalidated PM2.5 readings for the seven days ending at `as_of`."""
    readings = requests.filter_measurement_window(
        Dataset(spark, folder)["air_records"], as_of
    )
    return readings.select("location_id", "measured_at_utc", "value", "run_ts")


def enrich_with_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings in the configured cities, enriched with the name and city from `sites`."""
    data = Dataset(spark, folder)
    locations = requests.site_locations(data["sites"]).join(
        data["areas"], "city", "left_semi"
    )
    return cleansing.flatten_air(
        requests.enrich_with_location(data["air_records"], locations)
    )


def parse_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each area's bounding box into four coordinates, all null if it is malformed."""
    return requests.with_parsed_bbox(Dataset(spark, folder)["areas"]).select(
        "area_id", "box.*"
    )


def bbox_sample_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 6x6 grid of traffic probe points for each area with a valid bounding box."""
    areas = Dataset(spark, folder)["areas"]
    invalid_areas = requests.areas_with_invalid_bbox(areas).select("area_id", "bbox")
    log_findings(invalid_areas, "areas with a malformed box")
    return requests.build_sample_grid(areas)


def nearest_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the speeds of the road segment nearest to each probe point, within 250 metres."""
    data = Dataset(spark, folder)
    speed_columns = ("currentSpeed", "freeFlowSpeed")
    segments = data["road_segments"].select(
        "segment_id", "lat1", "lon1", "lat2", "lon2", *speed_columns
    )
    matched = proximity.nearest_segment(
        requests.build_sample_grid(data["areas"]), segments
    )
    return matched.select(
        "area_id", "lat_step", "lon_step", "segment_id", "distance_m", *speed_columns
    )


def paged_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the readings from completed paginated fetches and log the failed fetches."""
    pages = materialize(responses.decode_pages(Dataset(spark, folder)["air_pages"]))
    fetches = materialize(responses.summarize_fetches(pages))
    log_findings(
        fetches.filter("failed").drop("failed", "has_results"), "failed fetches"
    )
    return cleansing.flatten_air(
        responses.explode_page_results(responses.get_successful_pages(pages, fetches))
    )


def flow_response_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse flow data into typed columns for each point whose latest request found a road."""
    return responses.decode_flow_responses(
        Dataset(spark, folder)["flow_responses"]
    ).drop(EXTRAS)


def stamp_traffic_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Convert parsed flow data to traffic records with coordinates, grid cell and timestamp."""
    samples = runs.stamp_traffic_samples(flow_response_decode(spark, folder))
    return samples.select("area_id", *TRAFFIC_RECORD.names)


def request_quota_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count traffic requests by area, day and outcome, and report when the quota was exceeded."""
    return responses.quota_usage(Dataset(spark, folder)["flow_responses"])


def probe_point_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Flag probe points that consume request quota without ever matching a road."""
    data = Dataset(spark, folder)
    return responses.probe_yield(
        requests.build_sample_grid(data["areas"]), data["flow_responses"]
    )


def empty_feed_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each captured run can be ingested and how many records it would produce."""
    data = Dataset(spark, folder)
    areas = data["areas"]
    air, traffic = run_concurrently(
        spark,
        lambda: runs.assemble_air_runs(areas, data["sites"], data["air_pages"]),
        lambda: runs.assemble_traffic_runs(areas, data["flow_responses"]),
    )
    return runs.feed_status(air, traffic)


def land_air_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the captured air runs to the landing zone and read back their readings."""
    data = Dataset(spark, folder)
    landing = LandingZone(spark, new_work_dir(spark, "landing"))
    land.land_air_runs(data["areas"], data["sites"], data["air_pages"], landing)
    return cleansing.flatten_air(_read_landed_records(landing, envelopes.MEASUREMENTS))


def land_traffic_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the captured traffic runs to the landing zone and read back their samples."""
    data = Dataset(spark, folder)
    landing = LandingZone(spark, new_work_dir(spark, "landing"))
    land.land_traffic_runs(data["areas"], data["flow_responses"], landing)
    samples = _read_landed_records(landing, envelopes.SEGMENTS)
    return samples.withColumn(
        "captured_at", times.parse_iso_instant(col("captured_at"))
    )


def landed_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write both feeds to the landing zone and count records per run and per run location."""
    air, traffic = land.land_captured_runs(
        folder, LandingZone(spark, new_work_dir(spark, "landing"))
    )
    return air.counts.unionByName(traffic.counts)


def _read_landed_records(
    landing: LandingZone, kind: envelopes.EnvelopeKind
) -> DataFrame:
    return landing.bundles(kind).select("area_id", "run_ts", inline(kind.name))
