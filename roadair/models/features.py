"""Feature engineering and train/test splitting for the gold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from roadair.functions import times
from roadair.schemas import CELL_HOUR_KEY
from roadair.session import materialize

FEATURES = (
    "avg_speed_kmph",
    "avg_congestion_index",
    "is_rush_hour",
    "hour_sin",
    "hour_cos",
)
SHORT_NAMES = ("speed", "congestion", "rush", "sin", "cos")
TARGET = "avg_aqi"

SPLIT_SEED = 42
TEST_FRACTION = 0.2


def complete_cases(gold: DataFrame) -> DataFrame:
    """Drop gold rows whose target, speed or congestion is null or NaN."""
    return gold.dropna(subset=[TARGET, *FEATURES[:2]])


def feature_columns(
    speed: Column, congestion: Column, rush_hour: Column, hour: Column
) -> dict[str, Column]:
    """Build the five traffic feature columns, keyed by name in `FEATURES` order."""
    values = (
        speed,
        congestion,
        rush_hour.cast("int"),
        *times.cyclical_hour(hour).values(),
    )
    return dict(zip(FEATURES, values, strict=True))


def model_features(gold: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the keys, features, target and any `extra_cols` from the complete gold rows."""
    features = feature_columns(*map(col, (*FEATURES[:3], "hour")))
    return complete_cases(gold).select(
        *CELL_HOUR_KEY,
        *(value.alias(name) for name, value in features.items()),
        TARGET,
        *extra_cols,
    )


def draw(seed: int = SPLIT_SEED) -> Column:
    """Hash a gold row's key to a uniform value in [0, 1) that stays stable as the data grows."""
    digest = md5(concat_ws("|", lit(seed), *CELL_HOUR_KEY))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def is_held_out(test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Return whether a gold row belongs to the test set."""
    return draw(seed) < test_fraction


def with_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a `split` column with the value 'train' or 'test'."""
    split = when(is_held_out(test_fraction, seed), "test").otherwise("train")
    return df.withColumn("split", split)


def prepare_examples(gold: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize `model_features` with a `split` column for reuse across model passes."""
    return materialize(with_split(model_features(gold, *extra_cols)))


def training_rows(examples: DataFrame) -> DataFrame:
    """Return the training split."""
    return examples.filter(col("split") == "train")


def held_out_rows(examples: DataFrame) -> DataFrame:
    """Return the test split."""
    return examples.filter(col("split") == "test")
