"""Raw-to-silver cleansing: validate records, derive indices and deduplicate per hour.

Validation runs before deduplication, so an invalid row never replaces a valid one. Deduplication
uses a total order, so duplicates, input order and incremental merges do not affect the result.
Columns outside the declared schema pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import StructType

from roadair.functions import geo, indices, times
from roadair.functions.numeric import is_finite, is_missing
from roadair.operators.frames import (
    apply_with_daily_partitioning,
    keep_greatest,
    quoted,
    with_column_no_pushdown,
)
from roadair.schemas import (
    AIR_SILVER,
    CELL_HOUR_KEY,
    FLOW,
    SENSOR_HOUR_KEY,
    TRAFFIC_SILVER,
)

# Deduplication prefers the latest event time, then the latest run. Other columns are tie-breakers.
_AIR_LABELS = ("city", "location_name", "parameter", "unit")
AIR_PRECEDENCE = ("measured_at_utc", "run_ts", "value", "lat", "lon", *_AIR_LABELS)
TRAFFIC_PRECEDENCE = ("captured_at", "run_ts", "sample_lat", "sample_lon", *FLOW.names)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for cleaning air and traffic records.

    Attributes:
        pm25_range: minimum and maximum concentration that a sensor can measure.
        aqi_bands: breakpoints that map concentration to AQI.
        rush_hours: hours flagged as rush hour.
        cell_places: decimal places of a grid cell. Set `rekey_traffic` too when changing it.
        rekey_traffic: recompute each traffic sample's cell key with the rule used for air readings.
        any_iso_air_time: also accept air timestamps with fractional seconds or a UTC offset.
    """

    pm25_range: tuple[float, float] = (0.0, 1000.0)
    aqi_bands: tuple[indices.AqiBand, ...] = indices.AQI_BANDS
    rush_hours: tuple[int, ...] = indices.RUSH_HOURS
    cell_places: int = geo.CELL_DECIMAL_PLACES
    rekey_traffic: bool = False
    any_iso_air_time: bool = False


DEFAULT_RULES = CleaningRules()

# Repartitions rows without modifying them, e.g. to match the partitioning of a later write.
RepartitionFn = Callable[[DataFrame], DataFrame]


def parse_air_time(text: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Parse a reading's timestamp, returning null if it is not in an accepted format."""
    parse = (
        times.parse_iso_instant if rules.any_iso_air_time else times.parse_utc_seconds
    )
    return parse(text)


@cache
def _air_columns(rules: CleaningRules) -> dict[str, Column]:
    """Return the derived column expressions for air readings, cached across jobs and batches."""
    return {
        "measured_at_utc": parse_air_time(col("date_utc"), rules),
        "date_key": times.utc_date(col("measured_at_utc")),
        "hour": times.utc_hour(col("measured_at_utc")),
        "aqi": indices.pm25_to_aqi(col("value"), rules.aqi_bands),
        "station_id": geo.cell_key(col("lat"), col("lon"), rules.cell_places),
    }


@cache
def _traffic_columns(rules: CleaningRules) -> dict[str, Column]:
    """Return the derived column expressions for traffic samples."""
    return {
        "captured_at": times.parse_iso_instant(col("captured_at")),
        "date_key": times.utc_date(col("captured_at")),
        "congestion_index": indices.congestion_index(
            col("currentSpeed"), col("freeFlowSpeed")
        ),
        "is_rush_hour": indices.is_rush_hour(col("hour"), rules.rush_hours),
    }


def _add_derived_columns(
    df: DataFrame, columns: dict[str, Column], *names: str
) -> DataFrame:
    return df.withColumns({name: columns[name] for name in names})


def flatten_air(records: DataFrame) -> DataFrame:
    """Flatten `date` and `coordinates` into `date_utc`, `date_local`, `lat` and `lon`."""
    return records.selectExpr(
        "* EXCEPT (date, coordinates)",
        "date.utc AS date_utc",
        "date.local AS date_local",
        "coordinates.latitude AS lat",
        "coordinates.longitude AS lon",
    )


def parse_air(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Flatten the records and add `measured_at_utc`, without dropping any rows."""
    measured_at = _air_columns(rules)["measured_at_utc"]
    return with_column_no_pushdown(flatten_air(records), "measured_at_utc", measured_at)


def require_air_fields(readings: DataFrame) -> DataFrame:
    """Keep the parsed readings that have a sensor ID, a timestamp and a value."""
    has_keys = col("location_id").isNotNull() & col("measured_at_utc").isNotNull()
    return readings.filter(has_keys & ~is_missing(col("value")))


def filter_pm25_range(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the readings within the measurable PM2.5 range (inclusive)."""
    return readings.filter(col("value").between(*rules.pm25_range))


def valid_air(records: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return flattened valid readings with their UTC `date_key` and `hour`, keeping duplicates."""
    valid_df = filter_pm25_range(require_air_fields(parse_air(records, rules)), rules)
    return _add_derived_columns(valid_df, _air_columns(rules), "date_key", "hour")


def with_air_indices(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add each reading's `aqi` and its grid cell, `station_id`."""
    return _add_derived_columns(readings, _air_columns(rules), "aqi", "station_id")


def latest_air(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each sensor and hour."""
    return apply_with_daily_partitioning(
        lambda df: _deduplicate(df, SENSOR_HOUR_KEY, AIR_PRECEDENCE, AIR_SILVER),
        readings,
    )


def clean_air(
    records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    gather: RepartitionFn | None = None,
) -> DataFrame:
    """Build the air silver table: one valid reading per sensor and hour, with AQI and grid cell.

    `gather` repartitions the deduplicated rows. Columns that are cheaper to derive than to
    shuffle are added afterwards.
    """
    deduped_df = latest_air(valid_air(records, rules).drop("date_utc", "date_local"))
    if gather:
        deduped_df = _add_derived_columns(
            gather(deduped_df.drop("hour")), _air_columns(rules), "hour"
        )
    return _reorder_columns(with_air_indices(deduped_df, rules), AIR_SILVER)


def clean_air_values(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run `clean_air` without the label columns, to avoid reading and shuffling them.

    The labels only break ties between rows that match on every other column.
    """
    return clean_air(records.drop(*_AIR_LABELS), rules)


def require_traffic_fields(records: DataFrame) -> DataFrame:
    """Keep the samples that have a cell key, an hour and a speed."""
    has_keys = col("station_id").isNotNull() & col("hour").isNotNull()
    return records.filter(has_keys & ~is_missing(col("currentSpeed")))


def filter_positive_speed(records: DataFrame) -> DataFrame:
    """Keep the samples with a finite, positive speed. Samples of stopped traffic are dropped."""
    speed = col("currentSpeed")
    return records.filter(is_finite(speed) & (speed > 0))


def rekey_traffic(
    records: DataFrame, places: int = geo.CELL_DECIMAL_PLACES
) -> DataFrame:
    """Recompute `station_id` on the air sensor grid for samples with finite coordinates."""
    lat = col("sample_lat")
    lon = col("sample_lon")
    cell_key = when(is_finite(lat, lon), geo.cell_key(lat, lon, places))
    return with_column_no_pushdown(
        records, "station_id", cell_key.otherwise(col("station_id"))
    )


def _filter_valid_traffic(records: DataFrame, rules: CleaningRules) -> DataFrame:
    if rules.rekey_traffic:
        records = rekey_traffic(records, rules.cell_places)
    return filter_positive_speed(require_traffic_fields(records))


def _with_traffic_indices(samples: DataFrame, rules: CleaningRules) -> DataFrame:
    return _add_derived_columns(
        samples, _traffic_columns(rules), "congestion_index", "is_rush_hour"
    )


def valid_traffic(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid samples with `congestion_index` and `is_rush_hour`, keeping duplicates."""
    return _with_traffic_indices(_filter_valid_traffic(records, rules), rules)


def parse_traffic(records: DataFrame) -> DataFrame:
    """Parse `captured_at` as a timestamp and add its UTC `date_key`; both are null if malformed.

    `hour` keeps the value set by the collector.
    """
    columns = _traffic_columns(DEFAULT_RULES)
    parsed_df = with_column_no_pushdown(records, "captured_at", columns["captured_at"])
    return _add_derived_columns(parsed_df, columns, "date_key")


def latest_traffic(samples: DataFrame) -> DataFrame:
    """Return the latest sample for each cell and hour."""
    return apply_with_daily_partitioning(_deduplicate_traffic, samples)


def _deduplicate_traffic(samples: DataFrame) -> DataFrame:
    return _deduplicate(samples, CELL_HOUR_KEY, TRAFFIC_PRECEDENCE, TRAFFIC_SILVER)


def clean_traffic(
    records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    gather: RepartitionFn | None = None,
) -> DataFrame:
    """Build the traffic silver table: one valid sample per cell and hour, with congestion index.

    `gather` repartitions the deduplicated rows. Columns that are cheaper to derive than to
    shuffle are added afterwards.
    """
    return _clean_traffic(records, rules, latest_traffic, gather)


def clean_traffic_speeds(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like `clean_traffic`, but drop the flow fields ranked below the speeds to shrink the shuffle.

    The output stays partitioned by cell and hour, so a join on those keys needs no extra shuffle.
    """
    unused_columns = (
        "currentTravelTime",
        "freeFlowTravelTime",
        "confidence",
        "roadClosure",
    )
    return _clean_traffic(records.drop(*unused_columns), rules, _deduplicate_traffic)


def _clean_traffic(
    records: DataFrame,
    rules: CleaningRules,
    deduplicate_fn: Callable[[DataFrame], DataFrame],
    gather: RepartitionFn | None = None,
) -> DataFrame:
    deduped_df = deduplicate_fn(parse_traffic(_filter_valid_traffic(records, rules)))
    if gather:
        deduped_df = gather(deduped_df)
    return _reorder_columns(_with_traffic_indices(deduped_df, rules), TRAFFIC_SILVER)


def _undeclared_columns(df: DataFrame, schema: StructType) -> list[str]:
    return [quoted(name) for name in df.columns if name not in schema.names]


def _reorder_columns(df: DataFrame, schema: StructType) -> DataFrame:
    declared_columns = [name for name in schema.names if name in df.columns]
    return df.selectExpr(*declared_columns, *_undeclared_columns(df, schema))


def _deduplicate(
    df: DataFrame, keys: list[str], precedence: tuple[str, ...], schema: StructType
) -> DataFrame:
    order_by: list[str | Column] = [name for name in precedence if name in df.columns]
    if extra_columns := _undeclared_columns(df, schema):
        order_by.append(to_json(struct(*extra_columns)))
    return keep_greatest(df, keys, order_by)
