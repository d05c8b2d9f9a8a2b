"""Detect drift between new data and the baseline the saved model was tested on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from roadair.models.features import FEATURES, TARGET
from roadair.models.linear import LinearModel
from roadair.operators.frames import fill_missing_keys, with_running_total
from roadair.session import materialize

MEASURES = (*FEATURES, TARGET, "error")
DATASET_LABELS = ("baseline", "new")

# Round values before comparing them, so floating-point noise is not reported as drift.
DECIMAL_PLACES = 6


def drift_report(
    baseline_df: DataFrame, new_df: DataFrame, model: LinearModel
) -> DataFrame:
    """Compare two `model_features` datasets on each feature, the target and the model's error.

    For each `measure`, reports both datasets' count, mean and population standard deviation, and
    the exact Kolmogorov-Smirnov `distance`, which is null if either has no values. The model is not
    refitted. Both inputs are read once, and no measure is sorted in a single task.
    """
    value, dataset = col("value"), col("side")
    combined = baseline_df.withColumn("side", lit("baseline")).unionByName(
        new_df.withColumn("side", lit("new")), allowMissingColumns=True
    )
    scored = combined.withColumn("error", model.prediction() - col(TARGET))
    unpivoted = (
        materialize(
            scored.select("side", *(col(name).cast("double") for name in MEASURES))
        )
        .unpivot("side", list(MEASURES), "measure", "value")
        .filter(value.isNotNull())
    )
    statistics = {"rows": count, "mean": avg, "std": stddev_pop}
    summary = unpivoted.groupBy("measure").agg(
        *(
            statistic(when(dataset == name, value)).alias(f"{name}_{label}")
            for label, statistic in statistics.items()
            for name in DATASET_LABELS
        )
    )
    summary = materialize(summary)

    value_counts = unpivoted.groupBy(
        "measure", F.round(value, DECIMAL_PLACES).alias("value")
    ).agg(*(count_if(dataset == name).alias(name) for name in DATASET_LABELS))
    baseline_freq, new_freq = (
        try_divide(name, f"{name}_rows") for name in DATASET_LABELS
    )
    # The summary is safe to broadcast: it has one row for each of the seven measures.
    freq_diffs = value_counts.join(broadcast(summary), "measure").withColumn(
        "lead", baseline_freq - new_freq
    )
    bucket = floor(asinh(value) * 1024)
    distances = (
        with_running_total(freq_diffs, "lead", ["measure"], "value", bucket)
        .groupBy("measure")
        .agg(F.round(F.max(F.abs("running_total")), 12).alias("distance"))
    )
    report = summary.join(distances, "measure")
    return fill_missing_keys(
        report, "measure", MEASURES, zero=[f"{name}_rows" for name in DATASET_LABELS]
    )
