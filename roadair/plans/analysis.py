"""Standard analysis of the gold table: summary statistics, chart data and model training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadair.models.features import model_features, with_split
from roadair.models.linear import actual_vs_predicted
from roadair.operators import reports
from roadair.plans.training import fit_and_save
from roadair.schemas import LONG, STRING, struct
from roadair.session import materialize, run_concurrently, create_small_dataframe
from roadair.sources.store import read_gold, overwrite_table


def analyse(
    spark: SparkSession, gold_folder: str, output: str, model_folder: str
) -> DataFrame:
    """Overwrite seven datasets under `output`, save the model, and return the datasets' row counts.

    All use the same gold snapshot, so they stay consistent even if gold is refreshed concurrently.
    """
    gold = materialize(read_gold(spark, gold_folder))

    def fit_and_predict(df: DataFrame) -> DataFrame:
        examples = with_split(model_features(df))
        return actual_vs_predicted(examples, fit_and_save(examples, model_folder))

    dataset_builders = {
        "gold_preview": reports.gold_preview,
        "describe_gold": reports.describe,
        "hourly_profile": reports.hourly_profile,
        "rush_hour_labelled": reports.rush_hour_labelled,
        "congestion_aqi_scatter": reports.congestion_aqi_density,
        "correlation_matrix": partial(reports.correlation_matrix, null_free=True),
        "actual_vs_predicted": fit_and_predict,
    }

    def write_dataset(name: str) -> int:
        return overwrite_table(dataset_builders[name](gold), output, name).count()

    writes = (partial(write_dataset, name) for name in dataset_builders)
    gold_count, *row_counts = run_concurrently(spark, gold.count, *writes)
    rows = [
        (name, row_count, gold_count)
        for name, row_count in zip(dataset_builders, row_counts)
    ]
    return create_small_dataframe(
        spark, rows, struct(data_set=STRING, row_count=LONG, gold_rows=LONG)
    )
