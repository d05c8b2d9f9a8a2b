"""Tests for the models against NumPy references, known synthetic effects and held-out data."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadair.functions.indices import RUSH_HOURS
from roadair.models import clusters, convex, linear
from roadair.models.features import FEATURES, prepare_examples, training_rows
from roadair.models.linear import LinearModel
from roadair.models.nonlinear import NonlinearModel
from roadair.schemas import CELL_HOUR_KEY, DOUBLE, GOLD, struct
from roadair.session import create_small_dataframe
from tests.rows import INF, NAN, frame, keys, values


def make_synthetic_examples(spark, target, size=3000, hours=range(24), free_flow=None):
    """Generate examples with AQI given by `target(speed, congestion, rush, noise)`."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(size):
        hour = int(rng.choice(hours))
        speed = rng.uniform(5, 60)
        congestion = 1 - speed / (free_flow or rng.uniform(60, 120))
        aqi = target(speed, congestion, hour in RUSH_HOURS, rng.normal())
        features = dict(zip(FEATURES, (speed, congestion, hour in RUSH_HOURS)))
        aqi_fields = {"avg_aqi": aqi, "max_aqi": aqi}
        rows.append({"station_id": str(i), **keys(hour), **features, **aqi_fields})
    incomplete_rows = [{**rows[0], "avg_aqi": None}, {**rows[0], "avg_speed_kmph": NAN}]
    return prepare_examples(frame(spark, GOLD, rows + incomplete_rows), "max_aqi")


def straight(speed, congestion, rush, noise):
    return 70 - 0.3 * speed + 40 * congestion + 10 * rush + 8 * noise


def curved(speed, congestion, rush, noise):
    return 200 * (congestion - 0.6) ** 2 + 60 * congestion * rush + noise


def build_design_matrix(examples_df) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix and target vector for the training rows, ordered by station_id.

    The matrix has an intercept column followed by the standardised features.
    """
    train_table = training_rows(examples_df).orderBy("station_id").toArrow()
    x = np.column_stack([train_table[name] for name in FEATURES])
    z = (x - x.mean(0)) / np.where(x.std(0) < 1e-9, np.inf, x.std(0))
    return np.column_stack([np.ones(len(z)), z]), train_table["avg_aqi"].to_numpy()


@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"hours": [8]},
        {"hours": [8, 13]},
        {"free_flow": 60},
        {"size": 4},
        {"size": 1},
    ],
    ids=[
        "full rank",
        "one snapshot",
        "two snapshots",
        "one road class",
        "few rows",
        "one row",
    ],
)
def test_fit_matches_minimum_norm_least_squares_solution(spark, shape):
    examples_df = make_synthetic_examples(spark, straight, **shape).withColumn(
        "split", lit("train")
    )
    model = LinearModel.fit(examples_df)
    expected = np.linalg.lstsq(*build_design_matrix(examples_df), rcond=1e-9)[0]
    actual = [model.intercept, *(term.coefficient for term in model.terms)]
    assert actual == pytest.approx(expected, abs=1e-8)


def test_train_test_split_depends_only_on_key(spark):
    for cell, day, hour, split in values(
        make_synthetic_examples(spark, straight), *CELL_HOUR_KEY, "split"
    ):
        digest = hashlib.md5(f"42|{cell}|{day}|{hour}".encode()).hexdigest()
        assert (split == "test") == (int(digest[:8], 16) < 0.2 * 2**32)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (2, 2), (3, 5)], (2 / 3, (4 / 3) ** 0.5, -1)),
        ([(2, 2), (2, 2)], (0, 0, 1)),
        ([(2, 1), (2, 3)], (1, 1, 0)),
        ([(2, 1)], (1, 1, None)),
        ([(1, None), (2, None)], (None, None, None)),
    ],
)
def test_error_metrics(spark, pairs, expected):
    pairs_df = create_small_dataframe(
        spark, pairs, struct(actual=DOUBLE, predicted=DOUBLE)
    )
    metrics_df = pairs_df.agg(*linear.error_metrics(col("actual"), col("predicted")))
    assert tuple(metrics_df.first()) == pytest.approx(expected)


def test_model_save_load_round_trip_and_scoring(spark, tmp_path):
    examples_df = make_synthetic_examples(spark, lambda *args: straight(*args[:3], 0))
    for model in (LinearModel.fit(examples_df.limit(0)), LinearModel.fit(examples_df)):
        model.save(spark, str(tmp_path))
        assert LinearModel.load(spark, str(tmp_path)) == model

    base_scenario = {
        "avg_speed_kmph": 20,
        "avg_congestion_index": 0.5,
        "is_rush_hour": True,
        "hour": 2,
    }
    invalid_overrides = [{name: None} for name in base_scenario] + [
        {FEATURES[0]: NAN},
        {FEATURES[1]: -INF},
    ]
    overrides = enumerate([{}, {"hour": 26}, *invalid_overrides])
    scenarios_df = frame(
        spark,
        "scenarios",
        [{"scenario_id": n, **base_scenario, **override} for n, override in overrides],
    )
    predictions = values(
        linear.score(scenarios_df, model), "scenario_id", "predicted_aqi"
    )
    assert [aqi for _, aqi in predictions] == [pytest.approx(94)] * 2 + [None] * len(
        invalid_overrides
    )


@pytest.mark.parametrize(
    ("target", "hours"),
    [
        (lambda *args: straight(*args) + 220 * (args[3] > 1.3), range(24)),
        (
            lambda speed, congestion, rush, noise: 300.0 * (noise + congestion > 0.6),
            [8],
        ),
        (lambda *args: 55.0, range(24)),
    ],
    ids=["spikes", "two far modes", "constant"],
)
def test_robust_regression_minimises_huber_loss(spark, target, hours):
    examples_df = make_synthetic_examples(spark, target, hours=hours)
    fitted_terms = convex.robust_regression(examples_df).collect()
    x, y = build_design_matrix(examples_df)

    def huber_loss(weights):
        abs_error = np.abs(y - x @ weights)
        return np.where(abs_error <= 20, abs_error**2 / 2, 20 * (abs_error - 10)).mean()

    reference_weights = np.zeros(6)
    for _ in range(2000):
        sqrt_irls_weights = np.sqrt(
            20 / np.maximum(np.abs(y - x @ reference_weights), 20)
        )
        reference_weights = np.linalg.lstsq(
            x * sqrt_irls_weights[:, None], y * sqrt_irls_weights
        )[0]
    weights = np.array([row.coefficient for row in fitted_terms])
    assert fitted_terms[0].mean_loss == pytest.approx(huber_loss(weights), abs=1e-9)
    assert huber_loss(weights) <= huber_loss(reference_weights) * (1 + 1e-5) + 1e-12
    assert not weights[~x.any(axis=0)].any()


@pytest.mark.parametrize(
    "target",
    [straight, lambda speed, *_: 150.0 * (speed < 20)],
    ids=["noisy", "separable"],
)
def test_classifier_converges_to_optimum(spark, target):
    examples_df = make_synthetic_examples(spark, target)
    classified_df = training_rows(convex.classify_polluted_hours(examples_df))
    probabilities = np.array(
        [row[1] for row in values(classified_df, "station_id", "probability")]
    )
    x, aqi = build_design_matrix(examples_df)
    weights = np.linalg.lstsq(x, np.log(probabilities) - np.log1p(-probabilities))[0]
    gradient = x.T @ (probabilities - (aqi > 100)) / len(x) + 0.001 * weights * [
        0,
        1,
        1,
        1,
        1,
        1,
    ]
    assert np.abs(gradient).max() < 1e-8


def test_single_class_input_yields_probability_zero_or_one(spark):
    for aqi, probability in [(50.0, 0.0), (150.0, 1.0)]:
        classified_df = convex.classify_polluted_hours(
            make_synthetic_examples(spark, lambda *_, aqi=aqi: aqi, 50)
        )
        assert set(values(classified_df, "probability")) == {probability}


@pytest.mark.parametrize(("target", "most"), [(curved, 0.6), (straight, 1.02)])
def test_nonlinear_model_rmse_relative_to_linear_baseline(
    spark, tmp_path, target, most
):
    examples_df = make_synthetic_examples(spark, target)
    NonlinearModel.fit(training_rows(examples_df)).save(spark, str(tmp_path))
    model = NonlinearModel.load(spark, str(tmp_path))
    errors = [
        col("predicted_aqi") - col("avg_aqi"),
        model.base.prediction() - col("avg_aqi"),
    ]
    rmse_ratio = linear.rmse(errors[0]) / linear.rmse(errors[1])
    ratio_by_split = dict(
        model.predict(examples_df).groupBy("split").agg(rmse_ratio).collect()
    )
    assert ratio_by_split["train"] <= 1
    assert ratio_by_split["test"] <= most


@pytest.mark.parametrize("shape", [{"size": 1}, {"size": 40, "hours": [8]}])
def test_nonlinear_model_handles_constant_target(spark, shape):
    examples_df = make_synthetic_examples(spark, lambda *_: 55.0, **shape)
    predictions_df = NonlinearModel.fit(examples_df).predict(examples_df)
    assert values(predictions_df, "predicted_aqi") == pytest.approx(
        [55] * shape["size"]
    )


def make_cell_profiles(spark, profiles):
    rows = [
        {"station_id": f"{cell:03}_1.0", "avg_aqi": float(aqi), **keys(hour)}
        for cell, profile in enumerate(profiles)
        for hour, aqi in enumerate(profile)
    ]
    partial_key_rows = [{**row, "station_id": "1.0"} for row in rows[:24]]
    single_hour_rows = [{**rows[0], "station_id": "9.0_9.0"}]
    return clusters.daily_profiles(
        frame(spark, GOLD, rows + partial_key_rows + single_hour_rows)
    )


def test_clustering_converges_and_outperforms_quartile_baseline(spark):
    rng = np.random.default_rng(6)
    peaks = np.isin(range(24), RUSH_HOURS) * rng.choice([0, 60], (300, 1))
    profiles = rng.uniform(40, 90, (300, 1)) + peaks + rng.normal(0, 4, (300, 24))
    _, means, labels, distances = map(
        np.array,
        zip(*values(clusters.cluster_profiles(make_cell_profiles(spark, profiles)))),
    )

    centroids = np.array([profiles[labels == label].mean(0) for label in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert means == pytest.approx(profiles.mean(1))
    assert distances == pytest.approx(centroid_distances[range(300), labels])
    assert (np.diff(centroids.mean(1)) > 0).all()
    assert (centroid_distances.argmin(1) == labels).all()
    quartiles = np.split(profiles[np.argsort(means)], 4)
    assert (distances**2).sum() < sum(
        len(quartile) * quartile.var(0).sum() for quartile in quartiles
    )


@pytest.mark.parametrize(("distinct", "expected"), [(1, 1), (3, 3), (6, 4)])
def test_clustering_separates_distinct_profiles_with_equal_means(
    spark, distinct, expected
):
    profiles = np.tile(np.eye(24)[:distinct] * 24, (3, 1))
    clustered_df = clusters.cluster_profiles(make_cell_profiles(spark, profiles))
    assert set(values(clustered_df, "cluster")) == set(range(expected))
