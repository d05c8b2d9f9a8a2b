"""DuckDB reference queries for `landed`."""

from roadair.queries import dataset_sql as shared

_FILES = rf"""
    SELECT path, content, {shared.json_object("content")} AS envelope, CASE
        WHEN regexp_full_match(path, 'landing/air/measurements/[^/]*\.json') THEN 'measurements'
        WHEN regexp_full_match(path, 'landing/air/locations/[^/]*\.json') THEN 'locations'
        WHEN regexp_full_match(path, 'landing/traffic/[^/]*\.json') THEN 'segments' END AS kind
    FROM landing_files"""
_RECORD_COUNT = (
    "coalesce(json_array_length(envelope, '$.' || kind), 0)::BIGINT AS records"
)


def _explode_envelope_sql(kind: str) -> str:
    return f"""
    SELECT path, run_ts, {shared.json_elements("envelope", kind)}
    FROM (SELECT *, (envelope ->> '$.run_ts') AS run_ts FROM ({_FILES}) WHERE kind = '{kind}')"""


LANDING_JSON_SCAN = f"""
    SELECT path, kind, {shared.json_text("run_ts", "city")},
        {shared.json_number("hour", kind="INT")}, {_RECORD_COUNT}
    FROM (SELECT *, envelope AS element FROM ({_FILES}))
    WHERE kind IS NOT NULL AND envelope IS NOT NULL"""

ENVELOPE_EXPLODE = f"""
    SELECT path, position, run_ts, {shared.json_number("id", kind="BIGINT")},
        {shared.json_text("name")}
    FROM ({_explode_envelope_sql("locations")})"""

AIR_LANDING_SCAN = f"""
    SELECT path, position, run_ts, {shared.json_text("location_id", "location_name", "city")},
        {shared.MEASUREMENT_FIELDS}
    FROM ({_explode_envelope_sql("measurements")})"""

TRAFFIC_LANDING_SCAN = f"""
    SELECT path, position, run_ts, {shared.json_text("station_id")},
        {shared.json_number("sample_lat")}, {shared.json_number("sample_lon")},
        {shared.json_number("hour", kind="INT")}, {shared.json_text("captured_at")},
        {shared.FLOW_FIELDS}
    FROM ({_explode_envelope_sql("segments")})"""

UNION_LANDING_RUNS = f"""
    {shared.FLAT_AIR}
    UNION ALL BY NAME SELECT * EXCLUDE (path, position) FROM ({AIR_LANDING_SCAN})"""

LANDING_FILE_AUDIT = f"""
    SELECT path, kind, CASE WHEN kind IS NULL THEN 'stray' WHEN envelope IS NULL THEN 'unreadable'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS state,
        records, strlen(content) AS size_bytes,
        CASE WHEN records > 0 THEN nullif(min(path) OVER (PARTITION BY kind, content), path) END
            AS copy_of
    FROM (SELECT *, {_RECORD_COUNT} FROM ({_FILES}))"""


def _members(feed: str, kind: str, declared_fields: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, member,
        CASE WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
        count(*) AS records, count(DISTINCT path) AS files,
        list_contains({declared_fields.split()}, member) AS declared
    FROM (SELECT path, member, json_type(element, '/' || member) AS type
        FROM (SELECT *, unnest(json_keys(element)) AS member FROM ({_explode_envelope_sql(kind)})))
    GROUP BY ALL"""


_AIR_FIELDS = "location_id location_name city parameter value unit date coordinates"
_TRAFFIC_FIELDS = """station_id sample_lat sample_lon hour captured_at currentSpeed freeFlowSpeed
    currentTravelTime freeFlowTravelTime confidence roadClosure"""

LANDING_SCHEMA_DRIFT = f"""
    {_members("air", "measurements", _AIR_FIELDS)}
    UNION ALL {_members("traffic", "segments", _TRAFFIC_FIELDS)}"""
