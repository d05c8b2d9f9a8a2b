"""DuckDB SQL reference implementations of the `cleaning` queries."""

from roadair.queries import dataset_sql as shared

FLATTEN_AIR = shared.FLAT_AIR

PARSE_AIR_TIMESTAMP = f"""
    SELECT location_id, run_ts, date_utc, {shared.parse_air_time("date_utc")} AS measured_at_utc
    FROM ({FLATTEN_AIR})"""

AIR_REQUIRED_FIELDS = f"""
    SELECT location_id, run_ts, date_utc, value FROM ({FLATTEN_AIR})
    WHERE location_id IS NOT NULL AND NOT isnan(value)
        AND {shared.parse_air_time("date_utc")} IS NOT NULL"""

PM25_RANGE_FILTER = f"""
    SELECT location_id, run_ts, date_utc, value FROM ({FLATTEN_AIR})
    WHERE value BETWEEN 0 AND 1000"""

PM25_TO_AQI = f"SELECT *, {shared.AQI} AS aqi FROM ({PM25_RANGE_FILTER})"

TIME_KEYS = (
    f"SELECT location_id, date_key, hour, measured_at_utc FROM ({shared.VALID_AIR})"
)

AIR_DEDUP = f"""
    SELECT location_id, date_key, hour, measured_at_utc, run_ts, value FROM ({shared.AIR_SILVER})"""

CLEAN_AIR = f"SELECT * EXCLUDE (run_ts) FROM ({shared.AIR_SILVER})"

PARSE_TRAFFIC_TIMESTAMP = f"""
    SELECT *, captured_at::DATE AS date_key
    FROM (SELECT station_id, run_ts, {shared.parse_traffic_time("captured_at")} AS captured_at
        FROM traffic_records)"""

TRAFFIC_REQUIRED_FIELDS = """
    SELECT station_id, run_ts, hour, currentSpeed FROM traffic_records
    WHERE station_id IS NOT NULL AND hour IS NOT NULL AND NOT isnan(currentSpeed)"""

POSITIVE_SPEED_FILTER = """
    SELECT station_id, run_ts, hour, currentSpeed FROM traffic_records
    WHERE isfinite(currentSpeed) AND currentSpeed > 0"""

RUSH_HOUR_FLAG = f"""
    SELECT station_id, run_ts, hour, {shared.IS_RUSH_HOUR} AS is_rush_hour FROM traffic_records"""

CONGESTION_INDEX = f"""
    SELECT station_id, run_ts, hour, currentSpeed, freeFlowSpeed, congestion_index, is_rush_hour
    FROM ({shared.VALID_TRAFFIC})"""

TRAFFIC_DEDUP = f"""
    SELECT station_id, date_key, hour, captured_at, run_ts, currentSpeed
    FROM ({shared.TRAFFIC_SILVER})"""

CLEAN_TRAFFIC = f"SELECT * EXCLUDE (run_ts) FROM ({shared.TRAFFIC_SILVER})"

GRID_CELL_KEY = f"""
    WITH positions AS (
        SELECT 'air' AS feed, lat, lon, NULL AS landed FROM ({FLATTEN_AIR})
        UNION ALL SELECT 'traffic', sample_lat, sample_lon, station_id FROM traffic_records),
    placed AS (
        SELECT feed, if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
            {shared.cell("lat", "lon")} AS station_id, landed
        FROM positions)
    SELECT feed, lat, lon, station_id, count(*) AS records,
        count(*) FILTER (landed <> station_id) AS mismatched
    FROM placed GROUP BY ALL"""
