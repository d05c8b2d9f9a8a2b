"""Save and load fitted models, so that every later batch is scored by the same model.

A model is a directory of Parquet tables on any file system that Spark can access. Saving never
overwrites a table, so use a new directory for each version. A partially saved model fails to load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadair.llm import language
from roadair.llm.arrays import flat
from roadair.llm.kneser_ney import NgramModel
from roadair.llm.language import LanguageModel
from roadair.llm.main_text import Weights
from roadair.llm.toxicity import ToxicityModel
from roadair.llm.urls import UrlModel
from roadair.session import create_small_dataframe
from roadair.sources import filesystem


def save_language_model(
    spark: SparkSession, model: LanguageModel, model_dir: str
) -> None:
    """Save the classifier weights, one row per classifier, and the language families."""
    weight_rows = enumerate(model.weights)
    _write(
        spark, model_dir, "machines", "contest long, weights array<float>", weight_rows
    )
    _write(
        spark,
        model_dir,
        "families",
        "families array<array<string>>",
        [(model.families,)],
    )


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a model saved by `save_language_model`."""
    families = tuple(
        map(tuple, _read_model_table(spark, model_dir, "families").first().families)
    )
    weights = flat(
        _read_model_table(spark, model_dir, "machines")
        .toArrow()
        .sort_by("contest")["weights"]
    )
    return LanguageModel(families, weights.reshape(-1, 1 << language.FEATURE_BITS))


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, model_dir: str
) -> None:
    """Save the random field's parameters and the coefficients that pool its marginals."""
    schema = "weights array<float>, coupling double, pooling array<double>"
    _write(
        spark,
        model_dir,
        "field",
        schema,
        [(model.weights, model.coupling, model.pooling)],
    )


def load_toxicity_model(spark: SparkSession, model_dir: str) -> ToxicityModel:
    """Load a model saved by `save_toxicity_model`."""
    weights, coupling, pooling = (
        _read_model_table(spark, model_dir, "field").toArrow().columns
    )
    return ToxicityModel(flat(weights), coupling[0].as_py(), flat(pooling))


def save_ngram_model(spark: SparkSession, model: NgramModel, model_dir: str) -> None:
    """Copy the hash arrays out of the work directory without collecting them to the driver."""
    model.arrays.write.parquet(filesystem.join(model_dir, "arrays"))
    _write(
        spark,
        model_dir,
        "summary",
        "order int, n_entries long",
        [(model.order, model.n_entries)],
    )


def load_ngram_model(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a model saved by `save_ngram_model`."""
    return NgramModel(
        _read_model_table(spark, model_dir, "arrays"),
        *_read_model_table(spark, model_dir, "summary").first(),
    )


def save_url_model(spark: SparkSession, model: UrlModel, model_dir: str) -> None:
    """Save the suffix statistics and, if present, the gradient-boosted trees."""
    model.suffixes.write.parquet(filesystem.join(model_dir, "suffixes"))
    if model.trees is not None:
        model.trees.save(filesystem.join(model_dir, "trees"))
    summary = [(model.trees is not None, model.n_suffixes, model.blocked_share)]
    _write(
        spark,
        model_dir,
        "summary",
        "has_trees boolean, n_suffixes long, share double",
        summary,
    )


def load_url_model(spark: SparkSession, model_dir: str) -> UrlModel:
    """Load a model saved by `save_url_model`."""
    has_trees, n_suffixes, blocked_share = _read_model_table(
        spark, model_dir, "summary"
    ).first()
    trees = (
        GBTClassificationModel.load(filesystem.join(model_dir, "trees"))
        if has_trees
        else None
    )
    return UrlModel(
        trees,
        _read_model_table(spark, model_dir, "suffixes"),
        n_suffixes,
        blocked_share,
    )


def save_page_weights(spark: SparkSession, weights: Weights, model_dir: str) -> None:
    """Save the word and tag scores used by `extract_main_text`."""
    rows = [(*key, score) for key, score in weights.items()]
    _write(
        spark, model_dir, "scores", "feature string, zone string, score double", rows
    )


def load_page_weights(spark: SparkSession, model_dir: str) -> Weights:
    """Load weights saved by `save_page_weights`."""
    rows = _read_model_table(spark, model_dir, "scores").collect()
    return {(feature, zone): score for feature, zone, score in rows}


def _write(
    spark: SparkSession,
    model_dir: str,
    table_name: str,
    schema: str,
    rows: Iterable[tuple],
) -> None:
    df = create_small_dataframe(spark, rows, StructType.fromDDL(schema))
    df.write.parquet(filesystem.join(model_dir, table_name))


def _read_model_table(
    spark: SparkSession, model_dir: str, table_name: str
) -> DataFrame:
    """Read a table with schema inference, so an uncommitted write fails instead of reading as empty."""
    return spark.read.parquet(filesystem.join(model_dir, table_name))
