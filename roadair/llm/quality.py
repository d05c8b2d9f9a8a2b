"""Quality filters based on word counts, repetition and per-language perplexity bounds.

Text with unusually high perplexity for its language is garbled. Text with unusually low
perplexity is repetitive: menus, lists, padding. Both are rejected.

The model can be trained on the corpus itself or on a trusted reference corpus. The latter is
stricter, since a model trained on a small corpus partly memorizes the outliers it then scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, min_by, when

from roadair.llm.arrays import GOLDEN_GAMMA, run_start_mask, segment_sums
from roadair.llm.copies import DuplicateGroups, text_digest
from roadair.llm.frames import broadcast_if_small, stored, as_string, with_computed
from roadair.llm.kneser_ney import NgramModel, with_surprisal
from roadair.llm.text import TextBatch, byte_class, shingle_hashes

SYMBOLS = byte_class(b"#*$%&|<>")
REPEAT_WINDOW = 3

# Bins per unit in the log-perplexity histogram used to compute the bounds.
HISTOGRAM_STEPS = 100

# Cap log-perplexity so that exp() does not overflow a double.
MAX_LOG_PERPLEXITY = 700.0

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A document needs at least `least_words` words, with at most `most_repeat_percent` percent of
    them in repeated trigrams.

    Its per-word perplexity, counting the end of the text as a word, must also be within its
    language's bounds. These lie `spreads_below` and `spreads_above` robust standard deviations
    from the language's median on a log scale. A clean corpus therefore loses almost nothing,
    whereas percentile cutoffs would always drop a fixed fraction.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    spreads_below: float = 3.5
    spreads_above: float = 5.0
    least_spread: float = 0.1


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add counts computed over the full `text`, replacing any columns with the same names.

    `n_words` counts words split on ASCII whitespace, and `word_chars` their code points.
    `n_symbols` counts characters in `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate
    an earlier line. `n_repeat_words` counts words in a trigram that occurs more than once. All
    counts are 0 for a null text.
    """
    return with_computed(docs, _text_counts, _COUNTS_SCHEMA, as_string(), once=False)


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel,
    rules: QualityRules = QualityRules(),
    copies: DuplicateGroups | None = None,
) -> DataFrame:
    """Return the quality metrics and filter result for each row of `docs`.

    The output has `doc_id`, `lang`, the `with_text_counts` columns, `base_failed`, `perplexity`, the
    inclusive bounds `lowest` and `highest`, and `kept`. Other input columns are ignored. Ids may be
    duplicated or null, and a null `lang` is treated as its own language. Null or empty texts fail
    the base rules. If all documents in a language fail them, its bounds are null.

    Every row is scored on its own text, but each group of exact and near duplicates counts only
    once toward the bounds. The duplicate groups are computed from `docs` unless `copies` is given.
    """
    inputs = docs.select(
        "doc_id", as_string("lang").alias("lang"), as_string().alias("text")
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.least_words) | is_repetitive
    scored = with_surprisal(with_text_counts(inputs), model).withColumn(
        "base_failed", base_failed
    )
    log_perplexity = least(
        col("surprise") / (col("n_words") + 1), lit(MAX_LOG_PERPLEXITY)
    )
    scored = scored.withColumns(
        {"perplexity": exp(log_perplexity), "digest": text_digest()}
    )
    scored = stored(scored.drop("text", "surprise"), "quality-scores")
    passing = (copies or DuplicateGroups.of(docs)).with_family(
        scored.filter("NOT base_failed")
    )
    group_perplexity = min_by("perplexity", "digest").alias("perplexity")
    group_scores = passing.groupBy("lang", "family").agg(group_perplexity)
    bounds = stored(perplexity_bands(group_scores, rules), "quality-bands")
    bounds = broadcast_if_small(
        bounds.withColumnRenamed("lang", "band"), bounds.count()
    )
    with_bounds = scored.join(bounds, col("lang").eqNullSafe(col("band")), "left").drop(
        "band"
    )
    in_bounds = col("perplexity").between(col("lowest"), col("highest"))
    return with_bounds.withColumn("kept", ~col("base_failed") & in_bounds).drop(
        "digest"
    )


def perplexity_bands(
    scores: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute the `lowest` and `highest` acceptable `perplexity` for each `lang` from all its rows.

    The spread is the median absolute deviation (MAD), scaled to estimate the standard deviation
    of a normal distribution.
    """
    lang_window = Window.partitionBy("lang")

    def weighted_median(col_name: str) -> Column:
        reaches_half = 2 * F.sum("count").over(lang_window.orderBy(col_name)) >= F.sum(
            "count"
        ).over(lang_window)
        return F.min(when(reaches_half, col(col_name))).over(lang_window)

    histogram_bin = F.round(log("perplexity") * HISTOGRAM_STEPS) / HISTOGRAM_STEPS
    robust_std = greatest(1.4826 * col("typical_distance"), lit(rules.least_spread))
    return (
        scores.groupBy("lang", histogram_bin.alias("step"))
        .count()
        .withColumn("middle", weighted_median("step"))
        .withColumn("distance", F.abs(col("step") - col("middle")))
        .withColumn("typical_distance", weighted_median("distance"))
        .select(
            "lang",
            exp(col("middle") - rules.spreads_below * robust_std).alias("lowest"),
            exp(col("middle") + rules.spreads_above * robust_std).alias("highest"),
        )
        .distinct()
    )


def _text_counts(column: pa.Array) -> list[np.ndarray]:
    texts = TextBatch.of(column)
    words = texts.words()
    n_whitespace = texts.lengths - segment_sums(
        words.stops - words.starts, words.offsets
    )
    word_chars = np.asarray(pc.utf8_length(column).fill_null(0)) - n_whitespace

    stops = np.flatnonzero(texts.data == ord("\n"))
    starts = np.append(0, stops[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts, stops), prepend=0) > 0
    starts = starts[has_words]
    stops = stops[has_words]
    rows = texts.rows_at(starts)
    duplicate_lines, _ = _find_duplicate_positions(texts.hashes(starts, stops), rows)
    n_dup_lines = np.bincount(rows[duplicate_lines], minlength=len(texts))

    words_remaining = words.room()
    ngram_starts = np.flatnonzero(words_remaining >= REPEAT_WINDOW)
    ngram_hashes = shingle_hashes(words.hashes(), words_remaining, REPEAT_WINDOW)[
        ngram_starts
    ]
    repeat_starts = ngram_starts[
        np.concatenate(
            _find_duplicate_positions(ngram_hashes, words.rows[ngram_starts])
        )
    ]
    in_repeat = np.zeros(len(words_remaining), bool)
    in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    n_repeat_words = segment_sums(in_repeat, words.offsets)
    return [words.counts, word_chars, texts.count(SYMBOLS), n_dup_lines, n_repeat_words]


def _find_duplicate_positions(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of duplicate hashes within each row, and of their sort-order predecessors.

    Each array omits one occurrence per group of equal hashes. Together they cover all occurrences.
    """
    keys = hashes + rows.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~run_start_mask(keys[order]))
    return order[duplicate_indices], order[duplicate_indices - 1]
