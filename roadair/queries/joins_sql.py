"""Brute-force DuckDB reference queries for `joins`."""

from roadair.queries import dataset_sql as shared

AIR_HOURLY = shared.HOURLY_AIR

TRAFFIC_HOURLY = f"""
    SELECT station_id, date_key, hour, avg(currentSpeed) AS avg_speed_kmph,
        avg(congestion_index) AS avg_congestion_index, is_rush_hour, count(*) AS traffic_samples
    FROM ({shared.VALID_TRAFFIC}) GROUP BY ALL"""

AIR_TRAFFIC_JOIN = shared.GOLD

AIR_TRAFFIC_JOIN_REKEYED = shared.gold(traffic_records=f"""
    SELECT * REPLACE (CASE WHEN isfinite(sample_lat) AND isfinite(sample_lon)
        THEN {shared.cell("sample_lat", "sample_lon")} ELSE station_id END AS station_id)
    FROM traffic_records""")

AIR_TRAFFIC_ASOF = f"""
    SELECT location_id, measured_at_utc, air.station_id, aqi, captured_at, currentSpeed,
        congestion_index
    FROM ({shared.AIR_SILVER}) air LEFT JOIN ({shared.TRAFFIC_SILVER}) road
        ON air.station_id = road.station_id
        AND captured_at BETWEEN measured_at_utc - INTERVAL 3 HOURS AND measured_at_utc
    QUALIFY row_number() OVER (PARTITION BY location_id, measured_at_utc
        ORDER BY captured_at DESC, road.hour DESC) = 1"""

_GEOLOCATED_AIR = (
    f"SELECT * FROM ({shared.AIR_SILVER}) WHERE abs(lat) <= 90 AND abs(lon) <= 180"
)
_HAS_VALID_COORDINATES = "abs(sample_lat) <= 90 AND abs(sample_lon) <= 180"
_DISTANCE = """2 * 6371000 * asin(least(1, sqrt(sin(radians(sample_lat - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(sample_lat)) * sin(radians(sample_lon - lon) / 2) ** 2)))"""

SENSOR_NEAREST_PROBE = f"""
    WITH sensors AS (
        SELECT location_id, lat, lon FROM ({_GEOLOCATED_AIR})
        QUALIFY measured_at_utc = max(measured_at_utc) OVER (PARTITION BY location_id)),
    probes AS (
        SELECT DISTINCT sample_lat, sample_lon FROM ({shared.VALID_TRAFFIC}) WHERE {_HAS_VALID_COORDINATES}),
    tied AS (
        SELECT location_id, sample_lat, sample_lon, {_DISTANCE} AS distance_m
        FROM sensors, probes WHERE distance_m <= 2000
        QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY location_id) + 1e-3)
    SELECT * FROM sensors LEFT JOIN tied USING (location_id)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY sample_lat, sample_lon) = 1"""

ROADSIDE_PM25_INTERPOLATION = f"""
    SELECT station_id, date_key, hour, count(*) AS sensors,
        sum(value * weight) / sum(weight) AS estimated_pm25
    FROM (SELECT road.station_id, date_key, hour, value, {_DISTANCE} AS distance_m,
            1 / greatest(distance_m, 10) ** 2 AS weight
        FROM ({shared.TRAFFIC_SILVER}) road JOIN ({_GEOLOCATED_AIR}) USING (date_key, hour)
        WHERE {_HAS_VALID_COORDINATES})
    WHERE distance_m <= 2000 GROUP BY ALL"""
