"""Queries that run each corpus operator with production settings on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from roadair.llm import (
    decontamination,
    kneser_ney,
    language,
    main_text,
    mixing,
    near_duplicates,
    quality,
    substrings,
    token_shards,
    toxicity,
    urls,
)
from roadair.llm.copies import DuplicateGroups
from roadair.llm.frames import stored, as_string
from roadair.llm.vocabulary import Vocabulary
from roadair.operators.frames import with_running_total
from roadair.session import new_work_dir
from roadair.sources.inputs import read_input

SOURCE_WEIGHTS = (5, 2, 1)

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns a document to `fold`. False for null ids."""
    return (crc32(as_string("doc_id")) % n_folds).eqNullSafe(fold)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model, holding out a third of the documents."""
    return language.fit_language_model(docs.filter(~in_fold(1, 3)))


def standard_mix(docs: DataFrame) -> mixing.MixConfig:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    source = col("source")
    sources = docs.select(as_string("source").alias("source")).distinct()
    sources = sources.withColumns(
        {"one": lit(1), "order": struct(source.isNull(), source)}
    )
    sort_prefix = struct(source.isNull(), left(source, lit(2)))
    numbered = with_running_total(
        stored(sources, "sources"), "one", ["one"], "order", sort_prefix
    )
    weight_index = (col("running_total") - 1) % len(SOURCE_WEIGHTS)
    return mixing.MixConfig(
        numbered.select(source, lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight"))
    )


def write_standard_shards(docs: DataFrame) -> DataFrame:
    """Write token shards to a new directory and return their index, with the path in `folder`."""
    output_dir = new_work_dir(docs.sparkSession, "token-shards")
    index = token_shards.write_token_shards(
        docs, output_dir, Vocabulary.load(VOCABULARY_FILE)
    )
    return index.withColumn("folder", lit(output_dir))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document statistics."""
    return substrings.remove_duplicate_substrings(
        read_input(spark, input_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token shards in training order and return the sequence index."""
    return write_standard_shards(read_input(spark, input_dir, "documents"))


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts, perplexity under a corpus-trained model, and filter result."""
    docs = read_input(spark, input_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    duplicate_groups = DuplicateGroups.of(docs)
    model = kneser_ney.fit_ngram_model(docs, copies=duplicate_groups)
    evaluated = quality.evaluate_quality(docs, model, copies=duplicate_groups)
    perplexity_cols = ("perplexity", "lowest", "highest")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *perplexity_cols
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicates.near_duplicate_groups(
        read_input(spark, input_dir, "documents")
    )


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's toxicity and toxic spans, holding out a fifth from training."""
    docs, labels = (
        read_input(spark, input_dir, name) for name in ("documents", "labels")
    )
    sample = toxicity.labelled_sample(docs, labels.filter(~in_fold(0, 5)))
    model = toxicity.fit_toxicity_model(toxicity.label_tokens(sample))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.tag_toxicity(docs, model).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted, "toxic_spans"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_input(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    docs = read_input(spark, input_dir, "documents")
    n_sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan = mixing.plan_mix(docs, standard_mix(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_input(spark, input_dir, "documents")
    predictions = language.identify_language(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to trees trained on the rule-labelled URLs."""
    pages = read_input(spark, input_dir, "pages")
    model = urls.fit_url_model(urls.label_by_lists(pages, URL_RULES))
    classified = urls.classify_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their main content."""
    pages = read_input(spark, input_dir, "pages")
    weights = main_text.fit_weights(main_text.label_by_markup(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return main_text.extract_main_text(pages, weights).select(
        "page_id", "url", "text", n_chars
    )
