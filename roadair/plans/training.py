"""Train, evaluate and save the linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadair.models import features
from roadair.models.linear import LinearModel, evaluate
from roadair.monitoring import log
from roadair.session import create_small_dataframe
from roadair.sources.store import read_gold

# Sample input for sanity-checking a saved model: heavy congestion during the morning rush hour.
SAMPLE_SCENARIO = {"speed": 20.0, "congestion": 0.65, "rush_hour": True, "hour": 8}


def fit_and_save(examples: DataFrame, model_folder: str) -> LinearModel:
    """Fit the model on the training split, save it, and return the reloaded model."""
    spark = examples.sparkSession
    LinearModel.fit(features.training_rows(examples)).save(spark, model_folder)
    model = LinearModel.load(spark, model_folder)
    weights = (f"{term.feature} {term.coefficient:+.4f}" for term in model.by_weight())
    log.info(
        "coefficients by magnitude: %s", ", ".join(weights) or "none, for lack of rows"
    )
    return model


def train(
    spark: SparkSession,
    gold_folder: str,
    model_folder: str,
    test_fraction: float = features.TEST_FRACTION,
    seed: int = features.SPLIT_SEED,
) -> DataFrame:
    """Train on the gold table. Returns one row of counts, test errors and the sample prediction."""
    gold = read_gold(spark, gold_folder)
    examples = features.with_split(features.model_features(gold), test_fraction, seed)
    model = fit_and_save(examples, model_folder)

    sample = {name: lit(value) for name, value in SAMPLE_SCENARIO.items()}
    sample_aqi = model.prediction(features.feature_columns(**sample))
    evaluation = evaluate(examples, model).withColumn("sample_aqi", sample_aqi)
    metrics = evaluation.first()
    log.info("evaluation: %s", metrics.asDict())
    return create_small_dataframe(spark, [metrics], evaluation.schema)
