"""Validate the ML queries on the input tables using NumPy and SQL-derived reference data."""

import numpy as np
import pytest

from roadair.models.linear import Z_COLUMNS
from roadair.queries import dataset_sql, health, joins, modelling, modelling_sql
from roadair.queries import tables as stored
from roadair.queries.landed_sql import AIR_LANDING_SCAN, LANDING_SCHEMA_DRIFT
from roadair.schemas import AIR_SILVER, CELL_HOUR_KEY
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def examples(tables):
    """Return every gold row with its split, standardised features and linear prediction."""
    join_keys = ", ".join(CELL_HOUR_KEY)
    sql = f"""
        SELECT scaled.*, 1.0::DOUBLE AS one, avg_aqi, max_aqi, fitted_aqi
        FROM ({modelling_sql.STANDARD_SCALE}) scaled
        JOIN ({dataset_sql.GOLD}) USING ({join_keys})
        JOIN ({modelling_sql.MODEL_ROUNDTRIP}) USING ({join_keys})"""
    return run_sql(sql, tables).to_pandas()


def join_with_examples(examples, result_df):
    """Join the examples to a query result, which must have one row per example."""
    result_pdf = result_df.toArrow().to_pandas()
    joined_pdf = examples.merge(result_pdf, on=[*CELL_HOUR_KEY, "split"])
    assert len(joined_pdf) == len(examples) == len(result_pdf)
    return joined_pdf


def build_design_matrix(pdf) -> np.ndarray:
    return pdf[["one", *Z_COLUMNS]].to_numpy()


def test_robust_regression_minimises_huber_loss(spark, tables, examples):
    terms = modelling.robust_aqi_regression(spark, tables).collect()
    train = examples[examples.split == "train"]
    error = train.avg_aqi.to_numpy() - build_design_matrix(train) @ [
        row.coefficient for row in terms
    ]
    losses = np.where(np.abs(error) <= 20, error**2 / 2, 20 * (np.abs(error) - 10))
    assert terms[0].mean_loss == pytest.approx(losses.mean())
    assert (
        np.abs(build_design_matrix(train).T @ np.clip(error, -20, 20)).max()
        / len(train)
        < 5e-3
    )


def test_classifier_matches_numpy_logistic_regression(spark, tables, examples):
    pdf = join_with_examples(
        examples, modelling.polluted_hour_classifier(spark, tables)
    )
    assert (pdf.polluted == (pdf.max_aqi > 100)).all()
    train = pdf[pdf.split == "train"]
    weights = np.zeros(6)
    ridge = np.diag([0] + [0.001] * 5)
    for _ in range(30):
        x = build_design_matrix(train)
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probs - train.polluted) / len(x) + ridge @ weights
        weights -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x / len(x) + ridge, gradient
        )
    expected = 1 / (1 + np.exp(-build_design_matrix(pdf) @ weights))
    assert np.abs(pdf.probability / expected - 1).max() < 1e-7


def test_nonlinear_model_error_is_within_tolerance_of_linear_baseline(
    spark, tables, examples
):
    pdf = join_with_examples(examples, modelling.nonlinear_aqi_model(spark, tables))
    for split, max_error_ratio in [("train", 1.0), ("test", 1.03)]:
        subset = pdf[pdf.split == split]
        error, baseline_error = (
            subset[name] - subset.avg_aqi for name in ("predicted_aqi", "fitted_aqi")
        )
        assert np.linalg.norm(error) <= max_error_ratio * np.linalg.norm(baseline_error)


def test_cell_profile_clusters_converge_and_are_no_worse_than_quartiles(spark, tables):
    sql = f"""
        SELECT station_id, list(aqi ORDER BY hour) AS profile
        FROM (SELECT station_id, hour, avg(avg_aqi) AS aqi FROM ({dataset_sql.HOURLY_AIR})
            WHERE contains(station_id, '_') GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 ORDER BY station_id"""
    profiles = run_sql(sql, tables).to_pydict()
    cells = (
        modelling.cell_profile_clusters(spark, tables).orderBy("station_id").toPandas()
    )
    assert list(cells.station_id) == profiles["station_id"]

    vectors = np.array(profiles["profile"])
    centroids = np.array([vectors[cells.cluster == i].mean(0) for i in range(4)])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert list(cells.distance) == pytest.approx(distances[cells.index, cells.cluster])
    assert (distances.argmin(1) == cells.cluster).all()
    quartile = 4 * np.argsort(np.argsort(vectors.mean(1))) // len(vectors)
    groups = [vectors[quartile == i] for i in range(4)]
    assert (cells.distance**2).sum() <= sum(
        len(group) * group.var(0).sum() for group in groups
    )


def test_faulty_readings_are_rare_and_excluded_from_gold(spark, tables):
    faults_pdf = health.sensor_fault_detection(spark, tables).toArrow().to_pandas()
    assert 0 < len(faults_pdf) < 0.1 * len(run_sql(dataset_sql.AIR_SILVER, tables))

    def get_reading_counts(gold_table):
        return gold_table.to_pandas().set_index(CELL_HOUR_KEY).sensor_readings

    fault_counts = faults_pdf.groupby(CELL_HOUR_KEY).size()
    expected = get_reading_counts(run_sql(dataset_sql.GOLD, tables)).sub(
        fault_counts, fill_value=0
    )
    actual = get_reading_counts(joins.gold_without_faults(spark, tables).toArrow())
    assert actual.to_dict() == expected[expected > 0].to_dict()


def test_inferred_silver_matches_silver_and_includes_undeclared_fields(spark, tables):
    silver_df = stored.silver_with_inferred_fields(spark, tables)
    air_df = silver_df.where("feed = 'air'").select(AIR_SILVER.names)
    assert_same_rows(air_df, run_sql(dataset_sql.air_silver(AIR_LANDING_SCAN), tables))
    undeclared = run_sql(
        f"SELECT member FROM ({LANDING_SCHEMA_DRIFT}) WHERE NOT declared", tables
    )
    assert set(undeclared["member"].to_pylist()) < set(silver_df.columns)
