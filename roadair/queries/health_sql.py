"""DuckDB SQL equivalents of the `health` queries."""

from roadair.queries import dataset_sql as shared

ROW_AUDIT = f"""
    WITH gold AS ({shared.GOLD}),
    sizes AS (SELECT
        (SELECT count(*) FROM air_records) AS air,
        (SELECT count(*) FROM ({shared.VALID_AIR})) AS valid_air,
        (SELECT count(*) FROM ({shared.AIR_SILVER})) AS clean_air,
        (SELECT count(*) FROM ({shared.HOURLY_AIR})) AS hourly_air,
        (SELECT count(*) FROM traffic_records) AS traffic,
        (SELECT count(*) FROM ({shared.VALID_TRAFFIC})) AS valid_traffic,
        (SELECT count(*) FROM ({shared.TRAFFIC_SILVER})) AS clean_traffic,
        (SELECT count(*) FROM gold) AS joined,
        (SELECT count(*) FROM gold WHERE {shared.HASH_FRACTION} < 0.2) AS held_out)
    SELECT stage, rows_in, rows_out, rows_in - rows_out AS removed
    FROM sizes, LATERAL (VALUES
        ('air_valid', air, valid_air), ('air_dedup', valid_air, clean_air),
        ('air_hourly', clean_air, hourly_air), ('air_joined', hourly_air, joined),
        ('traffic_valid', traffic, valid_traffic), ('traffic_dedup', valid_traffic, clean_traffic),
        ('traffic_joined', clean_traffic, joined),
        ('train', joined, joined - held_out), ('test', joined, held_out)
    ) stages(stage, rows_in, rows_out)"""

AIR_QUARANTINE = f"""
    SELECT location_id, run_ts, date_utc, value, CASE
        WHEN value IS NULL OR isnan(value) THEN 'missing_value'
        WHEN date_utc IS NULL THEN 'missing_time'
        WHEN {shared.parse_air_time("date_utc")} IS NULL THEN 'bad_time'
        WHEN location_id IS NULL THEN 'missing_location'
        WHEN value < 0 OR value > 1000 THEN 'out_of_range' END AS reason
    FROM ({shared.FLAT_AIR}) WHERE reason IS NOT NULL"""

TRAFFIC_QUARANTINE = f"""
    SELECT station_id, run_ts, hour, captured_at, currentSpeed, freeFlowSpeed, CASE
            WHEN station_id IS NULL THEN 'missing_cell'
            WHEN currentSpeed IS NULL OR isnan(currentSpeed) THEN 'missing_speed'
            WHEN hour IS NULL THEN 'missing_hour'
            WHEN isinf(currentSpeed) OR currentSpeed <= 0 THEN 'bad_speed'
            WHEN instant IS NULL THEN 'bad_time'
            WHEN hour <> hour(instant) THEN 'hour_mismatch'
            WHEN freeFlowSpeed IS NULL OR NOT isfinite(freeFlowSpeed) OR freeFlowSpeed <= 0
            THEN 'bad_free_flow' END AS reason,
        reason IN ('missing_cell', 'missing_speed', 'missing_hour', 'bad_speed') AS rejected
    FROM (SELECT *, {shared.parse_traffic_time("captured_at")} AS instant FROM traffic_records)
    WHERE reason IS NOT NULL"""

JOIN_COVERAGE = f"""
    SELECT station_id, date_key,
        count(*) FILTER (avg_aqi IS NOT NULL AND currentSpeed IS NOT NULL) AS matched_hours,
        count(*) FILTER (currentSpeed IS NULL) AS air_only_hours,
        count(*) FILTER (avg_aqi IS NULL) AS traffic_only_hours
    FROM ({shared.HOURLY_AIR})
    FULL JOIN ({shared.TRAFFIC_SILVER}) USING (station_id, date_key, hour)
    GROUP BY ALL"""

SENSOR_COMPLETENESS = f"""
    WITH hours AS (
        SELECT location_id, {shared.HOUR_START} AS start,
            datediff('hour', lag(start) OVER (PARTITION BY location_id ORDER BY start), start) - 1
                AS gap
        FROM ({shared.AIR_SILVER}))
    SELECT coalesce(location_id, id::VARCHAR) AS location_id, id IS NOT NULL AS listed,
        count(start) AS hours_reported, min(start) AS first_hour, max(start) AS last_hour,
        count(start) / (datediff('hour', min(start), max(start)) + 1) AS completeness,
        max(coalesce(gap, 0)) FILTER (start IS NOT NULL) AS longest_gap_hours
    FROM hours FULL JOIN sites ON location_id = id::VARCHAR GROUP BY 1, 2"""

READING_REVISIONS = f"""
    SELECT location_id, measured_at_utc, count(*) AS runs,
        min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
        arg_min(value, run_ts) AS first_value, arg_max(value, run_ts) AS last_value
    FROM (SELECT location_id, measured_at_utc, run_ts, max(value) AS value
        FROM ({shared.VALID_AIR}) GROUP BY ALL)
    GROUP BY ALL HAVING count(DISTINCT value) > 1"""

ARRIVAL_DELAY_PROFILE = rf"""
    WITH readings AS (
        SELECT count(*) AS copies, epoch(min(run_at) - measured_at_utc) AS waited
        FROM (SELECT *, try_strptime(run_ts, '%Y%m%dT%H%M%S') AS run_at FROM ({shared.VALID_AIR}))
        WHERE run_at IS NOT NULL AND regexp_full_match(run_ts, '\d{{8}}T\d{{6}}')
        GROUP BY location_id, measured_at_utc)
    SELECT least(greatest(floor(waited / 3600), -1), 168)::INT AS delay_hours,
        count(*) AS readings, sum(copies)::BIGINT AS records,
        sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS cumulative_share
    FROM readings GROUP BY 1"""

COLOCATED_SENSOR_AGREEMENT = f"""
    WITH silver AS (SELECT * FROM ({shared.AIR_SILVER}) WHERE isfinite(lat) AND isfinite(lon))
    SELECT a.location_id AS location_a, b.location_id AS location_b, count(*) AS shared_hours,
        avg(a.value - b.value) AS mean_difference,
        avg(abs(a.value - b.value)) AS mean_abs_difference,
        {shared.correlation("a.value", "b.value")} AS correlation
    FROM silver a JOIN silver b USING (station_id, date_key, hour)
    WHERE a.location_id < b.location_id GROUP BY 1, 2 HAVING count(*) >= 24"""

CELL_SENSOR_AGREEMENT = f"""
    WITH placed AS (SELECT * FROM ({shared.AIR_SILVER}) WHERE contains(station_id, '_')),
    hours AS (
        SELECT a.location_id, a.value, count(*) AS peers, avg(b.value) AS others
        FROM placed a JOIN placed b USING (station_id, date_key, hour)
        WHERE a.location_id <> b.location_id GROUP BY a.location_id, a.value, date_key, hour)
    SELECT location_id, count(*) AS shared_hours, avg(peers) AS mean_peers,
        avg(value - others) AS mean_difference, avg(abs(value - others)) AS mean_abs_difference,
        {shared.correlation("value", "others")} AS correlation
    FROM hours GROUP BY 1 HAVING count(*) >= 24"""

SENSOR_HISTORY = f"""
    WITH marked AS (
        SELECT *, location_name <> lag(location_name) OVER series AS renamed,
            station_id <> lag(station_id) OVER series AS moved,
            CASE WHEN moved IS NULL THEN 'first' WHEN renamed AND moved THEN 'both'
                WHEN renamed THEN 'renamed' WHEN moved THEN 'moved' END AS change
        FROM ({shared.AIR_SILVER}) WHERE location_name IS NOT NULL AND contains(station_id, '_')
        WINDOW series AS (PARTITION BY location_id ORDER BY measured_at_utc)),
    numbered AS (
        SELECT *, count(change) OVER (PARTITION BY location_id ORDER BY measured_at_utc) AS number
        FROM marked)
    SELECT location_id, number::INT AS version, location_name, station_id,
        min(measured_at_utc) AS valid_from,
        lead(valid_from) OVER (PARTITION BY location_id ORDER BY number) AS valid_to,
        count(*) AS readings, max(change) AS change
    FROM numbered GROUP BY location_id, number, location_name, station_id"""

SENSOR_CALIBRATION = f"""
    WITH ratios AS (
        SELECT location_id, count(*) OVER peers AS peers,
            avg(ln(value)) OVER peers - ln(value) AS gap
        FROM ({shared.AIR_SILVER}) WHERE city IS NOT NULL AND value > 0
        WINDOW peers AS (PARTITION BY city, date_key, hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    SELECT location_id, count(*) AS hours, exp(avg(gap)) AS factor, exp(stddev_pop(gap)) AS scatter
    FROM ratios WHERE peers >= 3 GROUP BY 1 HAVING count(*) >= 24"""

EXACT_DAILY_DISTINCT_COUNTS = f"""
    SELECT date_key, count(*) AS records, count(DISTINCT location_id) AS sensors,
        count(DISTINCT station_id) AS cells,
        count(DISTINCT (location_id, measured_at_utc)) AS readings
    FROM ({shared.VALID_AIR}) GROUP BY ROLLUP (date_key)"""
