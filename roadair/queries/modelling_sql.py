"""DuckDB reference queries for `modelling`.

The normal equations are solved by Gauss-Jordan elimination, which requires features to be either
constant or linearly independent.
"""

from roadair.queries import dataset_sql as shared
from roadair.queries.tables_sql import LANDING_TO_GOLD

_HOUR_ANGLE = "2 * pi() * (hour % 24) / 24"
_CYCLICAL_HOUR_COLUMNS = (
    f"sin({_HOUR_ANGLE}) AS hour_sin, cos({_HOUR_ANGLE}) AS hour_cos"
)
_FEATURE_NAMES = [
    "avg_speed_kmph",
    "avg_congestion_index",
    "is_rush_hour",
    "hour_sin",
    "hour_cos",
]
_KEY_COLUMNS = "station_id, date_key, hour"


def feature_vector_sql(
    speed: str = "avg_speed_kmph", congestion: str = "avg_congestion_index"
) -> str:
    """Return SQL that assembles the five features into the list column `x`."""
    return f"""[{speed}, {congestion}, is_rush_hour::INT,
        sin({_HOUR_ANGLE}), cos({_HOUR_ANGLE})]::DOUBLE[] AS x"""


def _fit_models_sql(training_sql: str, penalty: str = "0", size: int = 5) -> str:
    """Return SQL that fits one linear regression per `model` on features `x` and target `y`."""
    elimination_ctes = "".join(f""",
    step{k} AS MATERIALIZED (
        SELECT model, i, j, CASE WHEN i = {k} THEN a / corner ELSE a - beside * above / corner END a
        FROM (SELECT *, max(a) FILTER (i = {k} AND j = {k}) OVER (PARTITION BY model) AS corner,
                max(a) FILTER (j = {k}) OVER (PARTITION BY model, i) AS beside,
                max(a) FILTER (i = {k}) OVER (PARTITION BY model, j) AS above
            FROM step{k - 1}))""" for k in range(1, size + 1))
    return f"""
    WITH training AS MATERIALIZED (SELECT model, list_append(x, y) AS v FROM ({training_sql})),
    scaling AS (
        SELECT model, i, count(*) AS n, avg(v[i]) AS mean, stddev_pop(v[i]) < 1e-9 AS constant,
            if(i > {size} OR stddev_pop(v[i]) < 1e-9, 1, stddev_pop(v[i])) AS scale
        FROM training, range(1, {size + 2}) places(i) GROUP BY model, i),
    step0 AS (
        SELECT model, p.i AS i, q.i AS j,
            avg((v[p.i] - p.mean) / p.scale * (v[q.i] - q.mean) / q.scale)
                + if(p.i = q.i, p.constant::INT + {penalty}, 0) AS a
        FROM training JOIN scaling p USING (model) JOIN scaling q USING (model)
        WHERE p.i <= {size} GROUP BY model, p.i, q.i, p.constant, p.n){elimination_ctes}
    SELECT model, max(n) AS train_rows, arg_max(mean, i) AS intercept,
        list(mean ORDER BY i) AS means, list(scale ORDER BY i) AS scales,
        list(a ORDER BY i) AS weights
    FROM scaling LEFT JOIN (SELECT * FROM step{size} WHERE j > {size}) USING (model, i)
    GROUP BY model"""


PREDICTION = """(intercept
    + list_sum([weights[i] * (x[i] - means[i]) / scales[i] FOR i IN range(1, len(x) + 1)]))"""

_ERROR_METRICS = "avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse"
_R2 = """CASE WHEN count(error) < 2 THEN NULL
    WHEN stddev_pop(y) < 1e-9 THEN (avg(error ** 2) < 1e-18)::DOUBLE
    ELSE 1 - avg(error ** 2) / var_pop(y) END AS r2"""

MODEL_COMPLETE_CASES = f"""
    SELECT * FROM ({shared.GOLD})
    WHERE NOT isnan(avg_aqi + avg_speed_kmph + avg_congestion_index)"""

CYCLICAL_HOUR = f"SELECT scenario_id, hour, {_CYCLICAL_HOUR_COLUMNS} FROM scenarios"

MODEL_FEATURES = f"""
    SELECT {_KEY_COLUMNS}, avg_speed_kmph, avg_congestion_index, is_rush_hour::INT AS is_rush_hour,
        {_CYCLICAL_HOUR_COLUMNS}, avg_aqi
    FROM ({MODEL_COMPLETE_CASES})"""

_EXAMPLES_CTE = f"""examples AS MATERIALIZED (
    SELECT {_KEY_COLUMNS}, {feature_vector_sql()}, avg_aqi AS y, floor(5 * {shared.HASH_FRACTION})::INT AS fold,
        if({shared.HASH_FRACTION} < 0.2, 'test', 'train') AS split
    FROM ({MODEL_COMPLETE_CASES}))"""

# CTEs: `examples`, `fit` (the global model) and `tested` (test rows with `predicted_aqi`).
FITTED_MODEL_CTES = f"""{_EXAMPLES_CTE},
    fit AS ({_fit_models_sql("SELECT 0 AS model, x, y FROM examples WHERE split = 'train'")}),
    tested AS (
        SELECT {_KEY_COLUMNS}, x, y, {PREDICTION} AS predicted_aqi
        FROM examples LEFT JOIN fit ON true WHERE split = 'test')"""

TRAIN_TEST_SPLIT = f"WITH {_EXAMPLES_CTE} SELECT {_KEY_COLUMNS}, split FROM examples"

STANDARD_SCALE = f"""
    WITH {FITTED_MODEL_CTES}
    SELECT {_KEY_COLUMNS}, split, z[1] AS z_speed, z[2] AS z_congestion, z[3] AS z_rush, z[4] AS z_sin,
        z[5] AS z_cos
    FROM (SELECT *, [(x[i] - means[i]) / scales[i] FOR i IN range(1, 6)] AS z
        FROM examples LEFT JOIN fit ON true)"""

LINEAR_REGRESSION_FIT = f"""
    WITH {FITTED_MODEL_CTES}
    SELECT {_FEATURE_NAMES}[i] AS feature, i::INT AS position, means[i] AS mean, scales[i] AS scale,
        weights[i] AS coefficient, intercept
    FROM fit, range(1, 6) places(i)"""

MODEL_ROUNDTRIP = f"""
    WITH {FITTED_MODEL_CTES}
    SELECT {_KEY_COLUMNS}, {PREDICTION} AS fitted_aqi, {PREDICTION} AS reloaded_aqi
    FROM examples LEFT JOIN fit ON true"""

COEFFICIENT_RANKING = f"""
    SELECT feature, coefficient,
        row_number() OVER (ORDER BY round(abs(coefficient), 6) DESC, feature)::INT AS position
    FROM ({LINEAR_REGRESSION_FIT})"""

HOLDOUT_PREDICTIONS = f"""
    WITH {FITTED_MODEL_CTES}
    SELECT {_KEY_COLUMNS}, y AS actual_aqi, predicted_aqi FROM tested WHERE predicted_aqi IS NOT NULL"""

ACTUAL_VS_PREDICTED = f"""
    SELECT *, min(least(actual_aqi, predicted_aqi)) OVER () AS axis_min,
        max(greatest(actual_aqi, predicted_aqi)) OVER () AS axis_max
    FROM ({HOLDOUT_PREDICTIONS})"""

_METRICS = f"""
    SELECT (SELECT count(*) FROM examples WHERE split = 'train') AS train_rows,
        count(*) AS test_rows, {_ERROR_METRICS}, {_R2}
    FROM (SELECT y, predicted_aqi - y AS error FROM tested)"""

REGRESSION_METRICS = f"WITH {FITTED_MODEL_CTES} {_METRICS}"

TRAIN_AQI_MODEL = f"""
    WITH {FITTED_MODEL_CTES},
    jam AS (SELECT {feature_vector_sql("20", "0.65")} FROM (SELECT true AS is_rush_hour, 8 AS hour))
    SELECT *, (SELECT {PREDICTION} FROM fit, jam) AS sample_aqi FROM ({_METRICS})"""

SCORE_SCENARIOS = f"""
    WITH {FITTED_MODEL_CTES}
    SELECT scenario_id,
        CASE WHEN len([v FOR v IN x IF isfinite(v)]) = 5 THEN {PREDICTION} END AS predicted_aqi
    FROM (SELECT scenario_id, {feature_vector_sql()} FROM scenarios) LEFT JOIN fit ON true"""

_CV_TRAINING_ROWS = (
    "SELECT model, x, y FROM examples JOIN trials ON examples.fold <> trials.fold"
)

MODEL_CROSS_VALIDATION = f"""
    WITH {_EXAMPLES_CTE},
    trials AS (
        SELECT fold::INT AS fold, penalty, {{'fold': fold, 'penalty': penalty}} AS model
        FROM range(5) folds(fold), unnest([0, 0.01, 0.1, 1]::DOUBLE[]) penalties(penalty)),
    fits AS ({_fit_models_sql(_CV_TRAINING_ROWS, "model['penalty']")})
    SELECT fold, penalty, coalesce(train_rows, 0) AS train_rows, count(y) AS test_rows,
        {_ERROR_METRICS}, {_R2}
    FROM (SELECT *, {PREDICTION} - y AS error
        FROM trials LEFT JOIN fits USING (model) LEFT JOIN examples USING (fold))
    GROUP BY 1, 2, 3"""

_BACKTEST_TRAINING_ROWS = """
    SELECT model, x, y
    FROM examples JOIN (SELECT DISTINCT date_key AS model FROM examples) ON date_key < model"""

MODEL_DAILY_BACKTEST = f"""
    WITH {_EXAMPLES_CTE}, fits AS ({_fit_models_sql(_BACKTEST_TRAINING_ROWS)})
    SELECT date_key, train_rows, count(*) AS test_rows, {_ERROR_METRICS}, avg(error) AS bias,
        sqrt(avg((intercept - y) ** 2)) AS baseline_rmse
    FROM (SELECT *, {PREDICTION} - y AS error FROM examples JOIN fits ON date_key = model)
    WHERE train_rows >= 100 GROUP BY 1, 2"""

MODEL_DRIFT_CHECK = f"""
    WITH {FITTED_MODEL_CTES},
    arrived AS (
        SELECT {feature_vector_sql()}, avg_aqi AS y
        FROM ({LANDING_TO_GOLD}) ANTI JOIN ({shared.GOLD}) USING ({_KEY_COLUMNS})),
    measured AS MATERIALIZED (
        SELECT is_new, unnest({[*_FEATURE_NAMES, "avg_aqi", "error"]}) AS measure,
            unnest(x || [y, predicted_aqi - y]) AS value
        FROM (SELECT false AS is_new, x, y, predicted_aqi FROM tested
            UNION ALL SELECT true, x, y, {PREDICTION} FROM arrived LEFT JOIN fit ON true)),
    shares AS (
        SELECT *, count(value) FILTER (is_new) OVER below / nullif(
                count(value) FILTER (is_new) OVER (PARTITION BY measure), 0)
            - count(value) FILTER (NOT is_new) OVER below / nullif(
                count(value) FILTER (NOT is_new) OVER (PARTITION BY measure), 0) AS gap
        FROM measured WINDOW below AS (PARTITION BY measure ORDER BY round(value, 6) + 0))
    SELECT measure, count(value) FILTER (NOT is_new) AS baseline_rows,
        count(value) FILTER (is_new) AS new_rows,
        avg(value) FILTER (NOT is_new) AS baseline_mean, avg(value) FILTER (is_new) AS new_mean,
        stddev_pop(value) FILTER (NOT is_new) AS baseline_std,
        stddev_pop(value) FILTER (is_new) AS new_std, max(abs(gap)) AS distance
    FROM shares GROUP BY measure"""

_PER_CELL_TRAINING_ROWS = (
    "SELECT station_id AS model, x, y FROM examples WHERE split = 'train'"
)

PER_CELL_MODELS = f"""
    WITH {FITTED_MODEL_CTES}, fits AS ({_fit_models_sql(_PER_CELL_TRAINING_ROWS, "1 / p.n")})
    SELECT model AS station_id, train_rows, count(y) AS test_rows, intercept, weights[1] AS w_speed,
        weights[2] AS w_congestion, weights[3] AS w_rush, weights[4] AS w_sin, weights[5] AS w_cos,
        sqrt(avg(error ** 2)) AS rmse, sqrt(avg((predicted_aqi - y) ** 2)) AS global_rmse
    FROM (SELECT *, {PREDICTION} - y AS error FROM fits LEFT JOIN tested ON station_id = model)
    WHERE train_rows >= 24 GROUP BY ALL"""

NEXT_HOUR_AQI_FORECAST = f"""
    WITH {_EXAMPLES_CTE},
    steps AS (
        SELECT station_id, target_hour, list_append(x, current_aqi) AS x, current_aqi, y, 0 AS model
        FROM (SELECT station_id, x, y AS current_aqi,
            {shared.HOUR_START} + INTERVAL 1 HOUR AS target_hour FROM examples)
        JOIN (SELECT station_id, avg_aqi AS y, {shared.HOUR_START} AS target_hour
            FROM ({shared.HOURLY_AIR})) USING (station_id, target_hour)),
    fit AS ({_fit_models_sql("SELECT * FROM steps WHERE target_hour < '2024-03-01'", size=6)})
    SELECT station_id, target_hour, current_aqi, y AS actual_aqi, {PREDICTION} AS forecast_aqi
    FROM steps LEFT JOIN fit ON true WHERE target_hour >= '2024-03-01'"""
