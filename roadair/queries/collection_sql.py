"""Brute-force DuckDB SQL equivalents of the `collection` queries."""

from roadair.queries import dataset_sql as shared

_UTC_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"
_RUN_TS = "strftime(run_at, '%Y%m%dT%H%M%S') AS run_ts"
_WINDOW = f"""
    strftime(run_at - to_days(if(lookback_days BETWEEN 0 AND 3650, lookback_days, 7)), {_UTC_FORMAT})
        AS date_from,
    strftime(run_at, {_UTC_FORMAT}) AS date_to, {_RUN_TS}"""
_AIR_PAGES = "SELECT * REPLACE (timezone('UTC', run_at) AS run_at) FROM air_pages"
_FLOW_RESPONSES = (
    "SELECT * REPLACE (timezone('UTC', run_at) AS run_at) FROM flow_responses"
)

LOCATIONS_BY_CITY = """
    SELECT area_id, city, id AS location_id, coalesce(name, id::VARCHAR) AS location_name
    FROM areas JOIN sites USING (city)"""

AIR_REQUEST_PLAN = f"""
    SELECT area_id, location_id, location_name, city, {_WINDOW}
    FROM ({LOCATIONS_BY_CITY})
    JOIN (SELECT area_id, lookback_days, TIMESTAMP '2024-03-07' AS run_at FROM areas)
        USING (area_id)"""

RUN_STAMPS = f"""
    SELECT * EXCLUDE (folder, ending),
        folder || '/' || concat_ws('_', run_ts, area_id, ending) || '.json' AS path
    FROM (SELECT area_id, run_at, {_WINDOW}, kind, 'air/' || kind AS folder, kind AS ending
        FROM ({_AIR_PAGES}) LEFT JOIN areas USING (area_id),
            unnest(['locations', 'measurements']) AS kinds(kind)
        UNION
        SELECT area_id, run_at, NULL, NULL, {_RUN_TS}, 'segments', 'traffic', 'traffic'
        FROM ({_FLOW_RESPONSES}))"""

MEASUREMENT_WINDOW = f"""
    SELECT location_id, {shared.parse_air_time("date_utc")} AS measured_at_utc, value, run_ts
    FROM ({shared.FLAT_AIR})
    WHERE parameter = 'pm25' AND measured_at_utc BETWEEN '2024-02-25' AND '2024-03-03'"""

ENRICH_WITH_LOCATION = f"""
    SELECT readings.* REPLACE (coalesce(name, id::VARCHAR) AS location_name, sites.city AS city)
    FROM ({shared.FLAT_AIR}) readings JOIN sites ON location_id = id::VARCHAR
    WHERE sites.city IN (SELECT city FROM areas)"""

PARSE_BBOX = """
    WITH parts AS (
        SELECT area_id, [try_cast(part AS DOUBLE) FOR part IN string_split(bbox, ',')] AS parts
        FROM areas),
    boxes AS (
        SELECT area_id, CASE WHEN len(parts) = 4 AND len([x FOR x IN parts IF isfinite(x)]) = 4
            THEN parts END AS box
        FROM parts)
    SELECT area_id, box[1] AS min_lon, box[2] AS min_lat, box[3] AS max_lon, box[4] AS max_lat
    FROM boxes"""

BBOX_SAMPLE_GRID = f"""
    SELECT area_id, i::INT AS lat_step, j::INT AS lon_step,
        {shared.round_to_double("min_lat + i * ((max_lat - min_lat) / 5)", 6)} AS lat,
        {shared.round_to_double("min_lon + j * ((max_lon - min_lon) / 5)", 6)} AS lon
    FROM ({PARSE_BBOX}), range(6) north(i), range(6) east(j)
    WHERE min_lat IS NOT NULL"""

NEAREST_SEGMENT = f"""
    WITH planar AS (
        SELECT *, 111195 * cos(radians(lat)) AS east,
            (lon1 - lon) * east AS x1, (lat1 - lat) * 111195 AS y1,
            (lon2 - lon) * east AS x2, (lat2 - lat) * 111195 AS y2
        FROM ({BBOX_SAMPLE_GRID}) JOIN road_segments
            ON lat BETWEEN least(lat1, lat2) - 0.01 AND greatest(lat1, lat2) + 0.01
        WHERE isfinite(lat1 + lon1 + lat2 + lon2)),
    measured AS (
        SELECT *, CASE
            WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 * x1 + y1 * y1)
            WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN sqrt(x2 * x2 + y2 * y2)
            ELSE abs(x1 * y2 - x2 * y1) / sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2) END AS distance_m
        FROM planar),
    tied AS (
        SELECT * FROM measured WHERE distance_m <= 250
        QUALIFY distance_m <= 1e-3 + min(distance_m)
            OVER (PARTITION BY area_id, lat_step, lon_step))
    SELECT area_id, lat_step, lon_step, segment_id, distance_m, currentSpeed, freeFlowSpeed
    FROM tied
    QUALIFY segment_id = min(segment_id) OVER (PARTITION BY area_id, lat_step, lon_step)"""

_NEEDED_PAGES = f"""
    WITH latest AS (
        SELECT *, CASE WHEN status = 200 THEN {shared.json_object("body")} END AS answer
        FROM ({_AIR_PAGES}) WHERE page >= 1
        QUALIFY response_id = max(response_id)
            OVER (PARTITION BY area_id, run_at, location_id, page)),
    sized AS (
        SELECT *, coalesce(json_array_length(answer, '$.results'), 0) AS size,
            size > 0 AND size >= page_limit AS is_full
        FROM latest),
    reached AS (
        SELECT * FROM sized
        QUALIFY page - 1 = count(*) FILTER (is_full) OVER (PARTITION BY area_id, run_at, location_id
            ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT * FROM reached
    QUALIFY bool_or(answer IS NOT NULL AND NOT is_full)
        OVER (PARTITION BY area_id, run_at, location_id)"""

PAGED_RESULTS = f"""
    SELECT area_id, run_at, location_id, page, position, {shared.MEASUREMENT_FIELDS}
    FROM (SELECT area_id, run_at, location_id, page, {shared.json_elements("answer", "results")}
        FROM ({_NEEDED_PAGES}))"""

FLOW_RESPONSE_DECODE = f"""
    SELECT area_id, run_at, lat, lon, {shared.FLOW_FIELDS}
    FROM (SELECT *, json_extract({shared.json_object("body")}, '$.flowSegmentData') AS element
        FROM ({_FLOW_RESPONSES})
        QUALIFY response_id = max(response_id) OVER (PARTITION BY area_id, run_at, lat, lon))
    WHERE status = 200 AND json_type(element) = 'OBJECT'"""

_FLOW_COLUMNS = """
    currentSpeed, freeFlowSpeed, currentTravelTime, freeFlowTravelTime, confidence, roadClosure"""
_SAMPLE_METADATA_COLUMNS = r"""
    regexp_replace(printf('%.2f_%.2f', lat, lon), '(\.\d)0', '\1', 'g') AS station_id,
    lat AS sample_lat, lon AS sample_lon, hour(run_at)::INT AS hour"""

STAMP_TRAFFIC_SAMPLES = f"""
    SELECT area_id, {_SAMPLE_METADATA_COLUMNS}, strftime(run_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS captured_at, {_FLOW_COLUMNS}
    FROM ({FLOW_RESPONSE_DECODE})"""

REQUEST_QUOTA_USAGE = f"""
    SELECT area_id, run_at::DATE AS date_key, count(DISTINCT run_at) AS runs, count(*) AS requests,
        count(*) FILTER (status = 200) AS answered, count(*) FILTER (status = 404) AS no_road,
        count(*) FILTER (status = 403) AS refused,
        count(*) FILTER (status IS NULL OR status NOT IN (200, 403, 404)) AS failed,
        min(run_at) FILTER (spent > 2500) AS exceeded_at
    FROM (SELECT *, count(*) OVER (PARTITION BY area_id, run_at::DATE ORDER BY run_at) AS spent
        FROM ({_FLOW_RESPONSES}))
    GROUP BY ALL"""

PROBE_POINT_YIELD = f"""
    SELECT area_id, lat_step, lon_step, lat, lon, count(response_id) AS requests,
        count(*) FILTER (status = 200) AS answered, count(*) FILTER (status = 404) AS no_road,
        answered = 0 AND no_road >= 3 AS roadless
    FROM ({BBOX_SAMPLE_GRID}) LEFT JOIN flow_responses USING (area_id, lat, lon)
    GROUP BY 1, 2, 3, 4, 5"""

_FAILED_RUNS = f"""
    SELECT DISTINCT area_id, run_at
    FROM ({_AIR_PAGES}) JOIN ({LOCATIONS_BY_CITY}) USING (area_id, location_id)
    ANTI JOIN ({_NEEDED_PAGES}) USING (area_id, run_at, location_id)"""

_LANDED_READINGS = f"""
    SELECT * FROM ({PAGED_RESULTS}) JOIN ({LOCATIONS_BY_CITY}) USING (area_id, location_id)
    ANTI JOIN ({_FAILED_RUNS}) USING (area_id, run_at)"""

LAND_AIR_RUN = f"""
    SELECT area_id, {_RUN_TS}, location_id::VARCHAR AS location_id, location_name, city,
        parameter, value, unit, date_utc, date_local, lat, lon
    FROM ({_LANDED_READINGS})"""

LAND_TRAFFIC_RUN = f"""
    SELECT area_id, {_RUN_TS}, {_SAMPLE_METADATA_COLUMNS}, run_at AS captured_at, {_FLOW_COLUMNS}
    FROM ({BBOX_SAMPLE_GRID}) JOIN ({FLOW_RESPONSE_DECODE}) USING (area_id, lat, lon)"""

EMPTY_FEED_CHECK = f"""
    SELECT 'air' AS feed, area_id, run_at, CASE
            WHEN area_id NOT IN (SELECT area_id FROM areas) THEN 'unknown_area'
            WHEN area_id NOT IN (SELECT area_id FROM ({LOCATIONS_BY_CITY})) THEN 'no_locations'
            WHEN failed THEN 'failed_fetch' ELSE 'ok' END AS outcome,
        coalesce(landed, 0) AS records
    FROM (SELECT DISTINCT area_id, run_at FROM ({_AIR_PAGES}))
    LEFT JOIN (SELECT *, true AS failed FROM ({_FAILED_RUNS})) USING (area_id, run_at)
    LEFT JOIN (SELECT area_id, run_at, count(*) AS landed FROM ({_LANDED_READINGS}) GROUP BY ALL)
        USING (area_id, run_at)
    UNION ALL
    SELECT 'traffic', area_id, run_at, CASE
            WHEN area_id NOT IN (SELECT area_id FROM areas) THEN 'unknown_area'
            WHEN area_id NOT IN (SELECT area_id FROM ({BBOX_SAMPLE_GRID})) THEN 'bad_box'
            WHEN landed IS NULL THEN 'no_segments' ELSE 'ok' END,
        coalesce(landed, 0)
    FROM (SELECT DISTINCT area_id, run_at FROM ({_FLOW_RESPONSES}))
    LEFT JOIN (SELECT area_id, captured_at AS run_at, count(*) AS landed
        FROM ({LAND_TRAFFIC_RUN}) GROUP BY ALL) USING (area_id, run_at)"""

LANDED_RECORD_COUNTS = f"""
    WITH good AS (SELECT * FROM ({EMPTY_FEED_CHECK}) WHERE outcome = 'ok'),
    results AS (SELECT area_id, run_at, location_id AS id, page FROM ({PAGED_RESULTS}))
    SELECT feed, area_id, run_at, 'run' AS level, NULL::BIGINT AS location_id,
        NULL::VARCHAR AS location_name, records
    FROM good
    UNION ALL
    SELECT feed, area_id, run_at, 'location', id, coalesce(name, id::VARCHAR), count(page)
    FROM good JOIN areas USING (area_id) JOIN sites USING (city)
        LEFT JOIN results USING (area_id, run_at, id)
    WHERE feed = 'air' GROUP BY ALL"""
