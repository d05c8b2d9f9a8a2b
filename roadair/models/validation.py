"""Linear model validation: k-fold cross-validation, daily backtesting and per-cell models.

Each evaluation fits all of its models in one pass over the examples and scores them in a second.
Fold and daily models are small enough to broadcast: one row per fold and penalty, or per day.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    pandas_udf,
)
from pyspark.sql.types import ArrayType

from roadair.models.features import (
    FEATURES,
    SHORT_NAMES,
    TARGET,
    draw,
    held_out_rows,
    training_rows,
)
from roadair.models.linear import LinearModel, error_metrics, rmse
from roadair.models.moments import (
    Moments,
    moment_aggregates,
    compute_moments_by_key,
    solve_ridge,
)
from roadair.schemas import DATE, DOUBLE, INT, LONG, struct
from roadair.session import materialize, create_small_dataframe

_COLUMNS = (*FEATURES, TARGET)
_VECTOR = ArrayType(DOUBLE)

# Row schema of a fitted model. The last element of `mean` is the target mean, i.e. the intercept.
_FIT_FIELDS = {"train_rows": LONG, "mean": _VECTOR, "scale": _VECTOR, "weight": _VECTOR}


def _fit_ridge(moments: Moments | None, penalty: float = 0.0) -> tuple:
    if moments is None:
        return 0, None, None, None
    scale, weight = solve_ridge(moments.covariance, penalty)
    return moments.rows, moments.mean.tolist(), scale.tolist(), weight.tolist()


def _intercept() -> Column:
    return col("mean")[len(FEATURES)]


def _prediction() -> Column:
    mean = col("mean")
    scale = col("scale")
    weight = col("weight")
    terms = (
        weight[i] * (col(name) - mean[i]) / scale[i] for i, name in enumerate(FEATURES)
    )
    return sum(terms, _intercept())


def cross_validate(
    examples: DataFrame,
    num_folds: int = 5,
    penalties: Sequence[float] = (0.0, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Cross-validate a ridge model and return its error metrics per fold and penalty."""
    examples = examples.withColumn("fold", floor(draw() * num_folds).cast("int"))
    moments_by_fold = compute_moments_by_key(examples, "fold", _COLUMNS)
    rows = []
    for fold in range(num_folds):
        train_folds = [
            moments for fold_id, moments in moments_by_fold.items() if fold_id != fold
        ]
        train_moments = reduce(operator.add, train_folds) if train_folds else None
        rows += [
            (fold, penalty, *_fit_ridge(train_moments, penalty))
            for penalty in penalties
        ]
    models_df = create_small_dataframe(
        examples.sparkSession, rows, struct(fold=INT, penalty=DOUBLE, **_FIT_FIELDS)
    )

    metrics_df = (
        examples.join(broadcast(models_df), "fold")
        .withColumn("predicted", _prediction())
        .groupBy("fold", "penalty")
        .agg(
            count("*").alias("test_rows"), *error_metrics(col(TARGET), col("predicted"))
        )
    )
    return (
        models_df.select("fold", "penalty", "train_rows")
        .join(metrics_df, ["fold", "penalty"], "left")
        .fillna(0, subset=["test_rows"])
    )


def daily_backtest(examples: DataFrame, min_train_rows: int = 100) -> DataFrame:
    """Run an expanding-window backtest: score each day with a model trained on all prior days."""
    moments_by_day = compute_moments_by_key(examples, "date_key", _COLUMNS)
    rows = [
        (day, *_fit_ridge(train_moments))
        for day, train_moments in zip(
            list(moments_by_day)[1:], accumulate(moments_by_day.values())
        )
        if train_moments.rows >= min_train_rows
    ]
    models_df = create_small_dataframe(
        examples.sparkSession, rows, struct(date_key=DATE, **_FIT_FIELDS)
    )
    error = col("error")
    return (
        examples.join(broadcast(models_df), "date_key")
        .withColumn("error", _prediction() - col(TARGET))
        .groupBy("date_key", "train_rows")
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(error)).alias("mae"),
            rmse(error).alias("rmse"),
            avg(error).alias("bias"),
            rmse(_intercept() - col(TARGET)).alias("baseline_rmse"),
        )
    )


def fit_per_cell_models(
    examples: DataFrame,
    global_model: LinearModel,
    min_train_rows: int = 24,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge model per cell with enough data and compare its test RMSE to the global model's.

    Each cell is aggregated to one row of moments, and a pandas UDF solves the cells in batches.
    """
    num_columns = len(_COLUMNS)

    @pandas_udf(struct(scale=_VECTOR, weight=_VECTOR))
    def solve_ridge_udf(covariances: pd.Series, row_counts: pd.Series) -> pd.DataFrame:
        matrices = np.array(covariances.tolist()).reshape(-1, num_columns, num_columns)
        scale, weight = solve_ridge(matrices, penalty / row_counts.to_numpy())
        return pd.DataFrame({"scale": list(scale), "weight": list(weight)})

    models_df = materialize(
        training_rows(examples)
        .groupBy("station_id")
        .agg(*moment_aggregates(_COLUMNS))
        .where(col("rows") >= min_train_rows)
        .withColumn("fit", solve_ridge_udf("covariance", "rows"))
        .select("station_id", col("rows").alias("train_rows"), "mean", "fit.*")
    )
    metrics_df = (
        held_out_rows(examples)
        .join(models_df, "station_id")
        .withColumns({"own": _prediction(), "overall": global_model.prediction()})
        .groupBy("station_id")
        .agg(
            count("*").alias("test_rows"),
            rmse(col("own") - col(TARGET)).alias("rmse"),
            rmse(col("overall") - col(TARGET)).alias("global_rmse"),
        )
    )
    return models_df.join(metrics_df, "station_id", "left").select(
        "station_id",
        "train_rows",
        coalesce("test_rows", lit(0)).alias("test_rows"),
        _intercept().alias("intercept"),
        *(col("weight")[i].alias(f"w_{name}") for i, name in enumerate(SHORT_NAMES)),
        "rmse",
        "global_rmse",
    )
