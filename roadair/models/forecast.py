"""Forecast each cell's AQI one hour ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadair.functions import times
from roadair.models.features import FEATURES, TARGET, model_features
from roadair.models.linear import LinearModel
from roadair.session import materialize


def next_hour_forecast(
    gold: DataFrame, air_hourly: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on target hours before `cutoff` and forecast the AQI for those at or after it.

    The inputs are the traffic features and the current AQI. Labels come from `air_hourly`, so the
    target hour does not need traffic data.
    """
    hour = times.clock_hour_from_keys()
    features_df = model_features(gold).select(
        "station_id",
        times.hour_start(hour + 1).alias("target_hour"),
        col(TARGET).alias("current_aqi"),
        *FEATURES,
    )
    labels_df = air_hourly.select(
        "station_id",
        times.hour_start(hour).alias("target_hour"),
        col(TARGET).alias("actual_aqi"),
    )
    examples = materialize(features_df.join(labels_df, ["station_id", "target_hour"]))
    is_train = col("target_hour") < lit(cutoff)
    model = LinearModel.fit(
        examples.filter(is_train), [*FEATURES, "current_aqi"], "actual_aqi"
    )
    return examples.filter(~is_train).select(
        "station_id",
        "target_hour",
        "current_aqi",
        "actual_aqi",
        model.prediction().alias("forecast_aqi"),
    )
