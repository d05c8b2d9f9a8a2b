"""Brute-force DuckDB SQL equivalents of the `conditions` queries."""

from roadair.queries import dataset_sql as shared

CITY_DAILY_ROLLUP = f"""
    SELECT CASE grouping(city, date_key) WHEN 0 THEN 'day' WHEN 1 THEN 'city' ELSE 'total' END
            AS level,
        city, date_key, count(DISTINCT location_id) AS sensors, avg(value) AS avg_pm25,
        max(aqi) AS max_aqi, count(*) FILTER (aqi <= 50) AS hours_to_50,
        count(*) FILTER (aqi > 50 AND aqi <= 100) AS hours_to_100,
        count(*) FILTER (aqi > 100 AND aqi <= 150) AS hours_to_150,
        count(*) FILTER (aqi > 150 AND aqi <= 200) AS hours_to_200,
        count(*) FILTER (aqi > 200) AS hours_above_200
    FROM ({shared.AIR_SILVER}) GROUP BY ROLLUP (city, date_key) HAVING count(*) > 0"""

_PM25_SILVER = shared.air_silver(f"{shared.FLAT_AIR} WHERE parameter = 'pm25'")

GUIDELINE_EXCEEDANCES = f"""
    SELECT location_id, count(*) AS covered_days, count(*) FILTER (pm25 > 15) AS days_above,
        last(date_key ORDER BY pm25, date_key) AS worst_day, max(pm25) AS worst_pm25
    FROM (SELECT location_id, date_key, {shared.round_to_double("avg(value)", 6)} AS pm25
        FROM ({_PM25_SILVER}) GROUP BY ALL HAVING count(*) >= 18)
    GROUP BY 1"""

HOURLY_GAP_FILL = f"""
    WITH hours AS (
        SELECT location_id, {shared.HOUR_START} AS hour_start, value AS pm25
        FROM ({shared.AIR_SILVER})),
    gaps AS (
        SELECT *, lead(pm25) OVER series AS next_pm25,
            date_diff('hour', hour_start, lead(hour_start) OVER series) - 1 AS missing
        FROM hours WINDOW series AS (PARTITION BY location_id ORDER BY hour_start))
    SELECT *, false AS filled FROM hours
    UNION ALL
    SELECT location_id, hour_start + to_hours(k),
        pm25 + (next_pm25 - pm25) * k / (missing + 1), true
    FROM gaps, range(1, 4) AS steps(k) WHERE k <= missing AND missing <= 3"""

_LOCAL_TIME = shared.parse_air_time("left(date_local, 19) || 'Z'")

LOCAL_TIME_PROFILE = f"""
    SELECT city, isodow(start) > 5 AS is_weekend, hour(start)::INT AS local_hour,
        count(*) AS sensor_hours, avg(pm25) AS avg_pm25
    FROM (SELECT city, location_id, date_trunc('hour', {_LOCAL_TIME}) AS start, avg(value) AS pm25
        FROM ({shared.VALID_AIR}) GROUP BY ALL)
    WHERE start IS NOT NULL GROUP BY ALL"""

ROLLING_24H_PM25 = f"""
    SELECT location_id, date_key, hour, count(*) OVER period AS hours_present,
        avg(value) OVER period AS mean_pm25, max(value) OVER period AS peak_pm25
    FROM ({shared.AIR_SILVER})
    WINDOW period AS (PARTITION BY location_id ORDER BY {shared.HOUR_START}
        RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)"""

POLLUTION_EPISODES = f"""
    SELECT location_id, min(start) AS first_hour, max(start) AS last_hour, count(*) AS hours,
        max(aqi) AS peak_aqi, avg(value) AS mean_pm25
    FROM (SELECT *, {shared.HOUR_START} AS start,
            start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY start)) AS episode
        FROM ({shared.AIR_SILVER}) WHERE aqi > 100)
    GROUP BY location_id, episode"""

# Connected components. Requires an edge-list CTE `touching` (a, b) with a self-loop on every node.
_COMPONENTS = """
    reached AS (
        SELECT a AS node, a AS origin FROM touching GROUP BY a HAVING a = min(b)
        UNION SELECT b, origin FROM reached JOIN touching ON node = a WHERE b > origin),
    components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""

POLLUTION_HOTSPOT_EVENTS = f"""
    WITH RECURSIVE spots AS (
        SELECT station_id, max_aqi, {shared.HOUR_START} AS start,
            row_number() OVER (ORDER BY start, station_id) AS node,
            try_cast(split_part(station_id, '_', 1) AS DECIMAL(18, 2)) AS lat,
            try_cast(split_part(station_id, '_', 2) AS DECIMAL(18, 2)) AS lon
        FROM ({shared.HOURLY_AIR}) WHERE max_aqi > 100 AND contains(station_id, '_')),
    touching AS MATERIALIZED (
        SELECT a.node AS a, b.node AS b
        FROM (SELECT *, start + to_hours(unnest([-1, 0, 1])) AS near FROM spots) a
        JOIN spots b ON a.near = b.start
        WHERE abs(a.lat - b.lat) <= 0.01 AND abs(a.lon - b.lon) <= 0.01),
    {_COMPONENTS}
    SELECT min(start) AS first_hour, arg_min(station_id, node) AS origin_cell,
        max(start) AS last_hour, count(DISTINCT station_id) AS cells, count(*) AS cell_hours,
        max(max_aqi) AS peak_aqi
    FROM spots JOIN components USING (node) GROUP BY component"""

TRAVEL_TIME_RELIABILITY = f"""
    SELECT station_id, is_rush_hour, count(*) AS samples,
        avg(greatest(currentTravelTime - freeFlowTravelTime, 0)) AS mean_delay_s,
        quantile_cont(currentTravelTime / freeFlowTravelTime, 0.5) AS median_ratio,
        quantile_cont(currentTravelTime / freeFlowTravelTime, 0.95) AS p95_ratio
    FROM ({shared.VALID_TRAFFIC})
    WHERE isfinite(currentTravelTime) AND currentTravelTime > 0
        AND isfinite(freeFlowTravelTime) AND freeFlowTravelTime > 0
    GROUP BY ALL"""

ROAD_CLOSURE_SPELLS = f"""
    WITH observations AS (
        SELECT sample_lat, sample_lon, {shared.parse_traffic_time("captured_at")} AS seen,
            bool_or(lower(roadClosure) = 'true') AS closed
        FROM traffic_records
        WHERE isfinite(sample_lat) AND isfinite(sample_lon) AND seen IS NOT NULL
            AND lower(roadClosure) IN ('true', 'false')
        GROUP BY ALL),
    marked AS (
        SELECT *, if(lag(closed) OVER point AND seen <= lag(seen) OVER point + INTERVAL 2 HOURS,
            0, 1) AS begins
        FROM observations WINDOW point AS (PARTITION BY sample_lat, sample_lon ORDER BY seen))
    SELECT sample_lat, sample_lon, min(seen) AS first_seen, max(seen) AS last_seen,
        count(*) AS observations
    FROM (SELECT *, sum(begins) OVER (PARTITION BY sample_lat, sample_lon ORDER BY seen) AS spell
        FROM marked WHERE closed)
    GROUP BY sample_lat, sample_lon, spell"""

CONGESTED_CORRIDORS = f"""
    WITH RECURSIVE ends AS (
        SELECT segment_id, unnest([lat1, lat2]) AS lat, unnest([lon1, lon2]) AS lon
        FROM road_segments
        WHERE isfinite(lat1 + lon1 + lat2 + lon2 + currentSpeed + freeFlowSpeed)
            AND currentSpeed > 0 AND currentSpeed <= freeFlowSpeed / 2),
    touching AS MATERIALIZED (
        SELECT a.segment_id AS a, b.segment_id AS b FROM ends a JOIN ends b USING (lat, lon)),
    {_COMPONENTS}
    SELECT node AS segment_id, component AS corridor_id,
        count(*) OVER (PARTITION BY component) AS corridor_segments
    FROM components"""
