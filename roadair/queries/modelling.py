"""Train, evaluate and apply models that predict air quality from traffic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadair.functions import times
from roadair.models import (
    clusters,
    convex,
    drift,
    features,
    forecast,
    linear,
    validation,
)
from roadair.models.linear import LinearModel
from roadair.models.nonlinear import NonlinearModel
from roadair.operators.envelopes import RECORD_KINDS, extract_landed_records
from roadair.operators.gold import build_gold_from_records, join_hourly
from roadair.plans import training
from roadair.queries.dataset import Dataset
from roadair.schemas import CELL_HOUR_KEY
from roadair.session import materialize, new_work_dir
from roadair.sources import filesystem

# Default forecast cutoff: the first hour excluded from training.
FORECAST_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def _load_features_and_fit(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, LinearModel]:
    examples_df = Dataset(spark, folder).examples()
    return examples_df, LinearModel.fit(features.training_rows(examples_df))


def _train_and_save_model(spark: SparkSession, folder: str) -> LinearModel:
    examples_df = features.with_split(model_features(spark, folder))
    return training.fit_and_save(examples_df, new_work_dir(spark, "model"))


def model_complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gold rows with no missing feature or target values."""
    return features.complete_cases(Dataset(spark, folder).gold())


def cyclical_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each scenario's hour as sine and cosine features."""
    hours_df = Dataset(spark, folder)["scenarios"].select("scenario_id", "hour")
    return hours_df.withColumns(times.cyclical_hour(col("hour")))


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the model's five features and its target from gold."""
    return features.model_features(Dataset(spark, folder).gold())


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically assign each gold key to 'train' (about 80%) or 'test' (about 20%)."""
    return features.with_split(model_features(spark, folder)).select(
        *CELL_HOUR_KEY, "split"
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the features using statistics from the training set only."""
    scaled_df = linear.standardise(*_load_features_and_fit(spark, folder))
    return scaled_df.select(*CELL_HOUR_KEY, "split", *linear.Z_COLUMNS)


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the linear model, and return its parameters."""
    return _train_and_save_model(spark, folder).table(spark)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gold row's prediction before and after saving and reloading the model."""
    examples_df, model = _load_features_and_fit(spark, folder)
    model_dir = new_work_dir(spark, "model")
    model.save(spark, model_dir)
    return examples_df.select(
        *CELL_HOUR_KEY,
        model.prediction().alias("fitted_aqi"),
        LinearModel.load(spark, model_dir).prediction().alias("reloaded_aqi"),
    )


def coefficient_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the traffic features by coefficient magnitude in the linear model."""
    train_df = features.training_rows(
        features.with_split(model_features(spark, folder))
    )
    return linear.coefficient_ranking(spark, LinearModel.fit(train_df))


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's predictions on the test set."""
    return linear.holdout_predictions(*_load_features_and_fit(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the linear model's MAE, RMSE and R-squared on the test set."""
    return linear.evaluate(*_load_features_and_fit(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points and axis limits for the actual vs. predicted chart."""
    return linear.actual_vs_predicted(*_load_features_and_fit(spark, folder))


def train_aqi_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on stored gold, save the model and return its metrics and a sample prediction."""
    gold_dir = Dataset(spark, folder).store_gold()
    return training.train(
        spark, gold_folder=gold_dir, model_folder=filesystem.join(gold_dir, "model")
    )


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model, then predict AQI for each traffic scenario."""
    scored_df = linear.score(
        Dataset(spark, folder)["scenarios"], _train_and_save_model(spark, folder)
    )
    return scored_df.select("scenario_id", "predicted_aqi")


def model_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model, with and without a ridge penalty."""
    return validation.cross_validate(Dataset(spark, folder).examples())


def model_daily_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's error metrics using a model trained on all earlier days."""
    return validation.daily_backtest(Dataset(spark, folder).examples())


def model_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Measure data and prediction error drift in newly landed gold rows against the test set."""
    dataset = Dataset(spark, folder)
    existing_gold_df = materialize(dataset.gold())
    examples_df = features.with_split(features.model_features(existing_gold_df))
    model = training.fit_and_save(examples_df, new_work_dir(spark, "model"))
    landed_gold_df = build_gold_from_records(
        *(extract_landed_records(dataset.landed_files(), kind) for kind in RECORD_KINDS)
    )
    new_examples_df = features.model_features(
        landed_gold_df.join(existing_gold_df, CELL_HOUR_KEY, "left_anti")
    )
    return drift.drift_report(
        features.held_out_rows(examples_df), new_examples_df, model
    )


def per_cell_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model for each cell with enough history and compare it with the global model."""
    return validation.fit_per_cell_models(*_load_features_and_fit(spark, folder))


def robust_aqi_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model that is robust to outliers such as smoke episodes and sensor spikes."""
    return convex.robust_regression(Dataset(spark, folder).examples())


def polluted_hour_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of AQI above 100 per cell and hour from traffic features alone."""
    return convex.classify_polluted_hours(Dataset(spark, folder).examples("max_aqi"))


def nonlinear_aqi_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a nonlinear challenger model, then score every gold row."""
    examples_df = Dataset(spark, folder).examples()
    model_dir = new_work_dir(spark, "model")
    NonlinearModel.fit(features.training_rows(examples_df)).save(spark, model_dir)
    predictions_df = NonlinearModel.load(spark, model_dir).predict(examples_df)
    actual_aqi = col(features.TARGET).alias("actual_aqi")
    return predictions_df.select(*CELL_HOUR_KEY, "split", actual_aqi, "predicted_aqi")


def next_hour_aqi_forecast(
    spark: SparkSession, folder: str, as_of: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast each cell's AQI one hour ahead using a model trained on hours before `as_of`."""
    dataset = Dataset(spark, folder)
    air_df = materialize(dataset.air_hourly())
    return forecast.next_hour_forecast(
        join_hourly(air_df, dataset.traffic_speeds()), air_df, as_of
    )


def cell_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group cells into four clusters by their daily AQI profile."""
    return clusters.cluster_profiles(
        clusters.daily_profiles(Dataset(spark, folder).air_hourly())
    )
