"""DuckDB SQL for silver and gold, shared by the `*_sql` modules. Timestamps are naive UTC."""

IS_RUSH_HOUR = "coalesce(hour IN (7, 8, 9, 17, 18, 19), false)"
HOUR_START = "(date_key + to_hours(hour))"
HASH_FRACTION = "('0x' || left(md5(concat_ws('|', 42, station_id, date_key, hour)), 8))::BIGINT / 4294967296.0"


def round_to_decimal(expr: str, scale: int) -> str:
    """Return SQL that rounds a double's shortest decimal representation, half away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})"


def round_to_double(expr: str, scale: int) -> str:
    """Return SQL that rounds with `round_to_decimal` and casts back to a double."""
    return f"{round_to_decimal(expr, scale)}::DOUBLE"


def cell(lat: str, lon: str) -> str:
    """Return SQL for the grid cell ID of a coordinate pair."""
    coords = (
        f"CASE WHEN isfinite({x}) THEN {round_to_double(x, 2)}::VARCHAR END"
        for x in (lat, lon)
    )
    return f"concat_ws('_', {', '.join(coords)})"


def parse_air_time(expr: str) -> str:
    """Return SQL that parses an air reading's timestamp, yielding null if it is malformed."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"""


def parse_traffic_time(expr: str) -> str:
    """Return SQL that parses a traffic sample's timestamp, yielding null if it is malformed."""
    naive_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{naive_pattern}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ)) END"""


def correlation(a: str, b: str) -> str:
    """Return SQL for the Pearson correlation, which is null if either input is constant."""
    return f"CASE WHEN stddev_pop({a}) >= 1e-9 AND stddev_pop({b}) >= 1e-9 THEN corr({a}, {b}) END"


AQI = round_to_double(
    """CASE WHEN value <= 12 THEN value * (50e0 / 12)
        WHEN value <= 35.4e0 THEN 50 + (value - 12) * (50 / 23.4e0)
        WHEN value <= 55.4e0 THEN 100 + (value - 35.4e0) * (50e0 / 20)
        WHEN value <= 150.4e0 THEN 150 + (value - 55.4e0) * (50e0 / 95)
        WHEN value <= 250.4e0 THEN 200 + (value - 150.4e0)
        ELSE 300 END""",
    1,
)

CONGESTION = f"""CASE WHEN freeFlowSpeed <> 0 AND NOT isnan(freeFlowSpeed)
    THEN {round_to_double("greatest(1 - currentSpeed / freeFlowSpeed, 0)", 4)} ELSE 0 END"""

FLAT_AIR = """
    SELECT location_id, location_name, city, parameter, value, unit, run_ts,
        date.utc AS date_utc, date.local AS date_local,
        coordinates.latitude AS lat, coordinates.longitude AS lon
    FROM air_records"""

RAW_TRAFFIC = "SELECT * FROM traffic_records"


def valid_air(records: str = FLAT_AIR) -> str:
    """Return SQL that selects the valid rows from flattened air records."""
    return f"""
    SELECT *, measured_at_utc::DATE AS date_key, hour(measured_at_utc)::INT AS hour,
        {AQI} AS aqi, {cell("lat", "lon")} AS station_id
    FROM (SELECT *, {parse_air_time("date_utc")} AS measured_at_utc FROM ({records}))
    WHERE location_id IS NOT NULL AND measured_at_utc IS NOT NULL AND value BETWEEN 0 AND 1000"""


def air_silver(records: str = FLAT_AIR) -> str:
    """Return SQL that validates and deduplicates flattened air records for the silver layer."""
    return f"""
    SELECT location_id, date_key, hour, location_name, city, parameter, value, unit,
        measured_at_utc, lat, lon, aqi, station_id, run_ts
    FROM ({valid_air(records)})
    QUALIFY row_number() OVER (PARTITION BY location_id, date_key, hour
        ORDER BY measured_at_utc DESC, run_ts DESC, value DESC, lat DESC, lon DESC, city DESC,
            location_name DESC, parameter DESC, unit DESC) = 1"""


def valid_traffic(records: str = RAW_TRAFFIC) -> str:
    """Return SQL that selects the valid rows from traffic records."""
    return f"""
    SELECT *, captured_at::DATE AS date_key, {CONGESTION} AS congestion_index,
        {IS_RUSH_HOUR} AS is_rush_hour
    FROM (SELECT * REPLACE ({parse_traffic_time("captured_at")} AS captured_at) FROM ({records}))
    WHERE station_id IS NOT NULL AND hour IS NOT NULL
        AND isfinite(currentSpeed) AND currentSpeed > 0"""


def traffic_silver(records: str = RAW_TRAFFIC) -> str:
    """Return SQL that validates and deduplicates traffic records for the silver layer."""
    return f"""
    SELECT station_id, date_key, hour, sample_lat, sample_lon, captured_at, currentSpeed,
        freeFlowSpeed, currentTravelTime, freeFlowTravelTime, confidence, roadClosure,
        congestion_index, is_rush_hour, run_ts
    FROM ({valid_traffic(records)})
    QUALIFY row_number() OVER (PARTITION BY station_id, date_key, hour
        ORDER BY captured_at DESC, run_ts DESC, sample_lat DESC, sample_lon DESC,
            currentSpeed DESC, freeFlowSpeed DESC, currentTravelTime DESC,
            freeFlowTravelTime DESC, confidence DESC, roadClosure DESC) = 1"""


def air_hourly(readings: str) -> str:
    """Return SQL that aggregates readings by grid cell and hour."""
    return f"""
    SELECT station_id, date_key, hour, avg(aqi) AS avg_aqi, avg(value) AS avg_pm25,
        max(aqi) AS max_aqi, count(*) AS sensor_readings
    FROM ({readings}) GROUP BY ALL"""


def gold(air_records: str = FLAT_AIR, traffic_records: str = RAW_TRAFFIC) -> str:
    """Return SQL that builds the gold layer from flattened air records and traffic records."""
    return f"""
    SELECT air.*, currentSpeed AS avg_speed_kmph, congestion_index AS avg_congestion_index,
        is_rush_hour, 1::BIGINT AS traffic_samples
    FROM ({air_hourly(air_silver(air_records))}) air
    JOIN ({traffic_silver(traffic_records)}) USING (station_id, date_key, hour)"""


VALID_AIR = valid_air()
VALID_TRAFFIC = valid_traffic()
AIR_SILVER = air_silver()
TRAFFIC_SILVER = traffic_silver()
HOURLY_AIR = air_hourly(AIR_SILVER)
GOLD = gold()


def json_object(expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null unless it is a single object."""
    return f"""CASE WHEN json_valid({expr})
        THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN ({expr})::JSON END END"""


def json_elements(document: str, field: str) -> str:
    """Return SQL that explodes a JSON array field into `element` and `position` columns."""
    elements = f"json_extract({document}, '$.{field}[*]')"
    return f"unnest({elements}) AS element, unnest(range(len({elements})))::INT AS position"


def json_text(*paths: str) -> str:
    """Return SQL that extracts fields of `element` as string columns."""
    return ", ".join(
        f"(element ->> '$.{path}') AS {path.replace('.', '_')}" for path in paths
    )


def json_number(path: str, alias: str = "", kind: str = "DOUBLE") -> str:
    """Return SQL that extracts a field of `element`, yielding null unless it is a JSON number."""
    return f"""CASE WHEN json_type(element, '$.{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        THEN try_cast(element ->> '$.{path}' AS {kind}) END AS {alias or path}"""


MEASUREMENT_FIELDS = f"""{json_text("parameter")}, {json_number("value")},
    {json_text("unit", "date.utc", "date.local")},
    {json_number("coordinates.latitude", "lat")}, {json_number("coordinates.longitude", "lon")}"""

FLOW_FIELDS = f"""{json_number("currentSpeed")}, {json_number("freeFlowSpeed")},
    {json_number("currentTravelTime")}, {json_number("freeFlowTravelTime")},
    {json_number("confidence")}, {json_text("roadClosure")}"""
