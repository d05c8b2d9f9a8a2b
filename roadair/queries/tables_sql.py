"""DuckDB SQL equivalents of the queries in `tables`, written as full rebuilds."""

from roadair.queries import dataset_sql as shared
from roadair.queries.collection_sql import LAND_AIR_RUN, LAND_TRAFFIC_RUN
from roadair.queries.landed_sql import (
    AIR_LANDING_SCAN,
    TRAFFIC_LANDING_SCAN,
    UNION_LANDING_RUNS,
)

PARQUET_OVERWRITE_SINK = f"""
    SELECT table_name, date_key, count(*) AS row_count
    FROM (SELECT 'aqi_clean' AS table_name, date_key FROM ({shared.AIR_SILVER})
        UNION ALL SELECT 'traffic_clean', date_key FROM ({shared.TRAFFIC_SILVER})
        UNION ALL SELECT 'aqi_traffic_joined', date_key FROM ({shared.GOLD}))
    GROUP BY ALL"""

GOLD_SCAN = shared.GOLD

LANDING_TO_GOLD = shared.gold(AIR_LANDING_SCAN, TRAFFIC_LANDING_SCAN)

REGISTER_GOLD_TABLE = f"""
    SELECT date_key, count(*) AS gold_rows, count(DISTINCT station_id) AS cells,
        sum(sensor_readings)::BIGINT AS sensor_readings, max(max_aqi) AS max_aqi
    FROM ({shared.GOLD}) GROUP BY ALL"""

COLLECT_TO_CATALOG = shared.gold(
    f"{AIR_LANDING_SCAN} UNION ALL BY NAME {LAND_AIR_RUN}",
    f"""{TRAFFIC_LANDING_SCAN} UNION ALL BY NAME
    SELECT * REPLACE (strftime(captured_at, '%Y-%m-%dT%H:%M:%S.%f') AS captured_at)
    FROM ({LAND_TRAFFIC_RUN})""",
)

AIR_SILVER_UPSERT = f"""
    SELECT merged.*, CASE WHEN earlier.location_id IS NULL THEN 'inserted'
        WHEN merged IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change
    FROM (SELECT * EXCLUDE (run_ts) FROM ({shared.air_silver(UNION_LANDING_RUNS)})) merged
    LEFT JOIN (SELECT * EXCLUDE (run_ts) FROM ({shared.AIR_SILVER})) earlier
        USING (location_id, date_key, hour)"""

GOLD_INCREMENTAL_REFRESH = shared.gold(
    UNION_LANDING_RUNS, f"{shared.RAW_TRAFFIC} UNION ALL BY NAME {TRAFFIC_LANDING_SCAN}"
)
