"""Plan provider requests: locations and time windows for air, probe points for traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, sequence, when

from roadair.functions import geo, times
from roadair.functions.numeric import normalise_negative_zero
from roadair.operators.cleansing import parse_air
from roadair.operators.frames import skew_join, with_column_no_pushdown

LOOKBACK_DAYS = 7
MAX_LOOKBACK_DAYS = 3650
GRID_STEPS = 5
MAX_BROADCAST_LOCATIONS = 500_000
READINGS_PER_SLICE = 1_000_000


def site_locations(sites: DataFrame) -> DataFrame:
    """Map sites to `location_id`, `location_name` and `city`. A null name defaults to the id."""
    return sites.select(
        col("id").alias("location_id"),
        coalesce("name", col("id").cast("string")).alias("location_name"),
        "city",
    )


def area_locations(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Join areas to sites on an exact city match, one row per area and site."""
    return areas.join(site_locations(sites), "city")


def areas_without_locations(areas: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the areas whose city has no match in `sites`."""
    return areas.join(sites.select("city").distinct(), "city", "left_anti")


def enrich_with_location(
    records: DataFrame,
    locations: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_LOCATIONS,
) -> DataFrame:
    """Inner-join readings to `locations`, taking the name and city from that lookup table.

    A lookup table of up to `max_broadcast_rows` rows is broadcast to avoid shuffling the readings.
    Larger ones use a skew join that splits high-volume sensors across tasks.
    """
    lookup = locations.select(
        col("location_id").cast("string").alias("location_id"), "location_name", "city"
    )
    readings = records.drop("location_name", "city")
    if lookup.count() <= max_broadcast_rows:
        enriched = readings.join(broadcast(lookup), "location_id")
    else:
        enriched = skew_join(
            readings, lookup, ["location_id"], ["date"], READINGS_PER_SLICE
        )
    return enriched.select(*dict.fromkeys([*lookup.columns, *records.columns]))


def request_window(as_of: Column, lookback_days: Column) -> list[Column]:
    """Build `date_from`, `date_to` and `run_ts`. A null or invalid lookback uses the default."""
    is_valid = lookback_days.between(0, MAX_LOOKBACK_DAYS)
    days = when(is_valid, lookback_days).otherwise(LOOKBACK_DAYS)
    return [
        times.format_utc_seconds(times.days_before(as_of, days)).alias("date_from"),
        times.format_utc_seconds(as_of).alias("date_to"),
        times.format_run_stamp(as_of).alias("run_ts"),
    ]


def air_request_plan(areas: DataFrame, sites: DataFrame, as_of: datetime) -> DataFrame:
    """Build the request window for each area and location, for a run starting at `as_of`."""
    return area_locations(areas, sites).select(
        "area_id",
        "location_id",
        "location_name",
        "city",
        *request_window(lit(as_of), col("lookback_days")),
    )


def filter_measurement_window(
    records: DataFrame,
    as_of: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    parameter: str = "pm25",
) -> DataFrame:
    """Return the parsed readings of one pollutant within the lookback window (inclusive)."""
    start = times.days_before(lit(as_of), lit(lookback_days))
    # The accepted timestamp format sorts chronologically, so string bounds allow predicate pushdown.
    pushdown_filter = col("date.utc").between(
        *map(times.format_utc_seconds, (start, lit(as_of)))
    )
    readings = parse_air(
        records.filter((col("parameter") == parameter) & pushdown_filter)
    )
    return readings.filter(col("measured_at_utc").between(start, lit(as_of)))


def with_parsed_bbox(areas: DataFrame) -> DataFrame:
    """Parse `bbox` into a new `box` column, which is null for malformed input."""
    return with_column_no_pushdown(areas, "box", geo.parse_bbox(col("bbox")))


def areas_with_invalid_bbox(areas: DataFrame) -> DataFrame:
    """Return the areas whose bounding box is missing or malformed."""
    return with_parsed_bbox(areas).filter(col("box").isNull()).drop("box")


def build_sample_grid(areas: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """Generate `steps + 1` by `steps + 1` probe points per valid bounding box, edges included."""
    if steps < 1:
        raise ValueError(f"a grid needs at least one step, got {steps}")

    def interpolate_coordinate(axis: str) -> Column:
        low = col(f"box.min_{axis}")
        high = col(f"box.max_{axis}")
        coordinate = low + col(f"{axis}_step") * ((high - low) / steps)
        return normalise_negative_zero(F.round(coordinate, 6)).alias(axis)

    step_index = explode(sequence(lit(0), lit(steps)))
    return (
        with_parsed_bbox(areas)
        .filter(col("box").isNotNull())
        .withColumn("lat_step", step_index)
        .withColumn("lon_step", step_index)
        .select(
            "area_id",
            "lat_step",
            "lon_step",
            interpolate_coordinate("lat"),
            interpolate_coordinate("lon"),
        )
    )
