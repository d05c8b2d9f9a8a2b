"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output
is materialised as Parquet and read back as the next stage's `docs`. Every stage except the last
preserves the `documents` schema.

Extra columns pass through unchanged regardless of name, and empty input produces empty output.
The first stage drops text that is null or has no letters, and the second deduplicates rows. When
run standalone, later stages treat null text as empty and do not deduplicate. Rows with a null
`lang` are excluded from language model training, a null `source` is treated as a separate source,
and ties are broken by the smallest `doc_id`.

    python corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadair.llm import decontamination, language, mixing, near_duplicates, queries
from roadair.llm.frames import stored
from roadair.monitoring import step
from roadair.session import build_session
from roadair.sources.inputs import read_input


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a trained language."""
    return language.filter_by_language(docs, queries.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text matches the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of words."""
    return mixing.mix_sources(docs, queries.standard_mix(docs))


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write token IDs in training order and return one row per sequence."""
    return queries.write_standard_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("token_shards", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the index of written sequences."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with step(name):
            docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    folder = parser.parse_args().folder
    run(build_session(), folder).groupBy("folder").sum("n_tokens").show(truncate=False)
