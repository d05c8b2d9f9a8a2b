"""DuckDB batch reference queries for the final results of `streams`."""

from roadair.queries import cleaning_sql, modelling_sql, tables_sql
from roadair.queries import dataset_sql as shared

STREAM_LANDING_TO_GOLD = tables_sql.LANDING_TO_GOLD

STREAM_CLEAN_AIR = cleaning_sql.CLEAN_AIR

STREAM_DISTINCT_READINGS = f"""
    SELECT DISTINCT location_id, measured_at_utc, value FROM ({shared.VALID_AIR})"""

STREAM_TRAFFIC_WINDOWS = f"""
    SELECT station_id, date_trunc('hour', captured_at) - to_hours(back) AS window_start,
        count(*) AS samples, avg(currentSpeed) AS avg_speed_kmph,
        avg(congestion_index) AS avg_congestion_index, max(congestion_index) AS max_congestion_index
    FROM ({shared.VALID_TRAFFIC}), range(3) starts(back)
    WHERE captured_at IS NOT NULL GROUP BY ALL"""

STREAM_TRAFFIC_POLLUTION_ALERTS = f"""
    SELECT *, {shared.IS_RUSH_HOUR} AS is_rush_hour
    FROM (SELECT station_id, date_key, hour FROM ({shared.VALID_AIR}) WHERE aqi > 100
        INTERSECT
        SELECT station_id, date_key, hour FROM ({shared.VALID_TRAFFIC})
        WHERE congestion_index >= 0.5)"""

STREAM_SENSOR_UPTIME = f"""
    WITH marked AS (
        SELECT *, if(seen < lag(seen) OVER (PARTITION BY location_id ORDER BY seen)
            + INTERVAL 3 HOURS, 0, 1) AS begins
        FROM (SELECT DISTINCT location_id, measured_at_utc AS seen FROM ({shared.VALID_AIR})))
    SELECT location_id, min(seen) AS first_seen, max(seen) AS last_seen, count(*) AS readings
    FROM (SELECT *, sum(begins) OVER (PARTITION BY location_id ORDER BY seen) AS spell FROM marked)
    GROUP BY location_id, spell"""

STREAM_AQI_SCORING = f"""
    WITH {modelling_sql.FITTED_MODEL_CTES}
    SELECT station_id, run_ts, hour, currentSpeed, congestion_index,
        {modelling_sql.PREDICTION} AS predicted_aqi
    FROM (SELECT *, {modelling_sql.feature_vector_sql("currentSpeed", "congestion_index")}
        FROM ({shared.VALID_TRAFFIC}))
    LEFT JOIN fit ON true"""
