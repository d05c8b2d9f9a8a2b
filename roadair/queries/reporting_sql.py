"""DuckDB SQL equivalents of the queries in `reporting`."""

from roadair.queries import dataset_sql as shared
from roadair.queries.dataset_sql import GOLD

_MEAN_AQI = shared.round_to_double("round(avg(avg_aqi), 10)", 1)

RUSH_HOUR_COMPARISON = f"""
    SELECT is_rush_hour, {_MEAN_AQI} AS mean_aqi,
        {shared.round_to_double("round(avg(avg_congestion_index), 10)", 3)} AS mean_congestion
    FROM ({GOLD}) GROUP BY ALL"""

WORST_POLLUTION_HOURS = f"""
    SELECT *, row_number() OVER (ORDER BY avg_aqi DESC, hour)::INT AS position
    FROM (SELECT hour, {_MEAN_AQI} AS avg_aqi FROM ({GOLD}) GROUP BY 1)"""

GOLD_PREVIEW = f"SELECT * FROM ({GOLD}) ORDER BY station_id, date_key, hour LIMIT 20"

HOURLY_PROFILE = f"""
    SELECT hour, avg(avg_aqi) AS avg_aqi, avg(avg_congestion_index) AS avg_congestion_index
    FROM ({GOLD}) GROUP BY ALL"""

RUSH_HOUR_LABELLED = f"""
    SELECT if(is_rush_hour, 'Rush Hour', 'Non-Rush Hour') AS label, avg(avg_aqi) AS avg_aqi
    FROM ({GOLD}) GROUP BY ALL"""


def _unpivot_ctes(column_names: str) -> str:
    """Build CTEs that unpivot the gold table's space-separated `column_names`.

    The `names` CTE lists the columns; `numbers` has one row per key and column.
    """
    columns = column_names.split()
    return f"""
    names AS (SELECT unnest({columns}) AS name),
    numbers AS (
        SELECT (station_id, date_key, hour) AS key, unnest({columns}) AS name,
            unnest([{", ".join(columns)}]::DOUBLE[]) AS x
        FROM ({GOLD}))"""


_CORRELATION_COLUMNS = "avg_aqi avg_pm25 avg_speed_kmph avg_congestion_index hour"

DESCRIBE_GOLD = f"""
    WITH {_unpivot_ctes(_CORRELATION_COLUMNS + " max_aqi sensor_readings traffic_samples")}
    SELECT name AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS maximum
    FROM names LEFT JOIN numbers USING (name) GROUP BY ALL"""

CORRELATION_MATRIX = f"""
    WITH {_unpivot_ctes(_CORRELATION_COLUMNS)}
    SELECT * FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b)
    LEFT JOIN (
        SELECT a.name AS column_a, b.name AS column_b,
            {shared.correlation("a.x", "b.x")} AS correlation
        FROM numbers a JOIN numbers b USING (key) GROUP BY 1, 2) USING (column_a, column_b)"""

CONGESTION_AQI_SCATTER = f"""
    SELECT is_rush_hour,
        least(floor({shared.round_to_decimal("avg_congestion_index", 6)} * 20), 19)::INT AS congestion_bin,
        least(floor({shared.round_to_decimal("avg_aqi", 6)})::INT // 10, 29) AS aqi_bin, count(*) AS points
    FROM ({GOLD}) GROUP BY ALL"""

WORST_CELLS_PER_DAY = f"""
    SELECT date_key, row_number() OVER (PARTITION BY date_key
            ORDER BY {shared.round_to_decimal("mean_aqi", 6)} DESC, station_id)::INT AS position,
        station_id, hours, mean_aqi, mean_congestion
    FROM (SELECT date_key, station_id, count(*) AS hours, avg(avg_aqi) AS mean_aqi,
            avg(avg_congestion_index) AS mean_congestion
        FROM ({GOLD}) GROUP BY ALL)
    QUALIFY position <= 10"""

CELL_TRAFFIC_EFFECT = f"""
    SELECT station_id, count(*) AS hours,
        {shared.correlation("avg_congestion_index", "avg_aqi")} AS correlation,
        CASE WHEN stddev_pop(avg_congestion_index) >= 1e-9
            THEN regr_slope(avg_aqi, avg_congestion_index) END AS slope,
        avg(avg_aqi) FILTER (is_rush_hour) AS rush_aqi,
        avg(avg_aqi) FILTER (NOT is_rush_hour) AS other_aqi, rush_aqi - other_aqi AS rush_uplift
    FROM ({GOLD}) GROUP BY 1"""

CONTROLLED_CONGESTION_EFFECT = f"""
    WITH grouped AS (
        SELECT avg_aqi, avg_congestion_index,
            unnest(['none', 'cell', 'hour', 'cell_and_hour']) AS control,
            unnest(['', station_id, hour::VARCHAR, hour || '@' || station_id]) AS key
        FROM ({GOLD})),
    centred AS (
        SELECT control, key, avg_aqi - avg(avg_aqi) OVER alike AS y,
            avg_congestion_index - avg(avg_congestion_index) OVER alike AS x
        FROM grouped WINDOW alike AS (PARTITION BY control, key))
    SELECT control, count(DISTINCT key) AS "groups", count(*) AS hours,
        CASE WHEN stddev_pop(x) >= 1e-9 THEN regr_slope(y, x) END AS slope
    FROM centred GROUP BY 1"""

LAGGED_CORRELATION = f"""
    WITH lags AS (SELECT unnest(range(-6, 7))::INT AS lag_hours),
    shifted AS (
        SELECT station_id, congestion_index, lag_hours,
            {shared.HOUR_START} + to_hours(lag_hours) AS start
        FROM ({shared.TRAFFIC_SILVER}), lags WHERE hour BETWEEN 0 AND 23),
    pairs AS (
        SELECT * FROM shifted
        JOIN (SELECT *, {shared.HOUR_START} AS start FROM ({shared.HOURLY_AIR}))
            USING (station_id, start))
    SELECT lag_hours, count(avg_aqi) AS pairs,
        {shared.correlation("congestion_index", "avg_aqi")} AS correlation
    FROM lags LEFT JOIN pairs USING (lag_hours) GROUP BY 1"""

GOLD_ANALYSIS = f"""
    WITH sizes AS (
        SELECT count(*) AS gold_rows, count(DISTINCT hour) AS hours,
            count(DISTINCT is_rush_hour) AS labels,
            count(*) FILTER ({shared.HASH_FRACTION} < 0.2) AS held_out,
            (SELECT count(*) FROM ({CONGESTION_AQI_SCATTER})) AS bins
        FROM ({GOLD}))
    SELECT data_set, row_count, gold_rows
    FROM sizes, LATERAL (VALUES
        ('gold_preview', least(gold_rows, 20)), ('describe_gold', 8), ('hourly_profile', hours),
        ('rush_hour_labelled', labels), ('congestion_aqi_scatter', bins),
        ('correlation_matrix', 25), ('actual_vs_predicted', if(held_out < gold_rows, held_out, 0))
    ) sets(data_set, row_count)"""
