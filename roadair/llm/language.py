"""Hierarchical language identification: predict the family, then the language within it.

Both stages use majority voting over one-vs-one linear SVMs on hashed character n-grams of the
full text. Related languages are therefore separated by a classifier trained only on that pair,
which wastes no weight on their shared features. Families are predefined. If there are too many
to train a classifier for every pair, those with the most similar n-gram profiles are merged.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from roadair.llm.arrays import (
    to_list_array,
    flat,
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    sigmoid,
)
from roadair.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    as_valid_utf8,
    temp_column_name,
    stored,
    as_string,
    with_computed,
)
from roadair.llm.text import TextBatch
from roadair.session import create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Each unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 14

# N-grams are counted in chunks of this size to bound memory usage per task.
PROFILE_CHUNK_BYTES = 1 << 20

# Limits the size of the broadcast model (64 KB per classifier). Enough for hundreds of languages.
MAX_CLASSIFIERS = 4096

# Scales SVM margins to log-odds, so that a margin of 1 maps to a confidence of 0.98.
MARGIN_LOG_ODDS = 4.0

Families = tuple[tuple[str, ...], ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with one `weights` row per `one_vs_one_pairs` entry."""

    families: Families
    weights: np.ndarray


def one_vs_one_pairs(families: Families) -> list[tuple[tuple[str, ...], ...]]:
    """Return each classifier's class pair: family pairs, then language pairs within each family."""
    language_pairs = [
        ((a,), (b,)) for family in families for a, b in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Collection[str]] = FAMILIES,
    examples_per_language: int = 1000,
    cost: float = 10.0,
    most_machines: int = MAX_CLASSIFIERS,
) -> LanguageModel:
    """Train on `text` and `lang`, using up to `examples_per_language` distinct texts per language.

    Rows with no language or no letters are dropped. Each classifier is fitted in its own task;
    `cost` is the SVM penalty (C) for margin violations. Families are merged until at most
    `most_machines` classifiers are needed. Languages are never dropped to meet that limit:
    `ValueError` is raised if merging is not enough.
    """
    valid_df = labelled_df.select(
        as_string().alias("text"), as_string("lang").alias("lang")
    )
    valid_df = valid_df.filter(col("text").rlike(r"\p{L}"))
    sample_df = bounded_sample(valid_df, "lang", "text", examples_per_language)
    feature_schema = "features array<int>, values array<float>"
    examples = with_computed(
        sample_df, _sparse_ngram_profiles, feature_schema, as_valid_utf8()
    )
    examples = examples.withColumn("draw", xxhash64("text", "lang")).drop("text")
    examples = stored(examples, "language-examples")

    family_by_language = {
        code: (name,) for name, codes in families.items() for code in codes
    }
    languages_by_family: dict[object, list[str]] = {}
    for language in sorted(
        row.lang for row in examples.select("lang").distinct().collect()
    ):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    model_families = tuple(map(tuple, languages_by_family.values()))
    if sum(_count_classifiers(model_families)) > most_machines:
        model_families = _merge_similar_families(
            model_families, examples, most_machines
        )

    label_rows = [
        (classifier_id, language, label)
        for classifier_id, class_pair in enumerate(one_vs_one_pairs(model_families))
        for class_languages, label in zip(class_pair, (1, -1))
        for language in class_languages
    ]
    schema = StructType.fromDDL("contest long, lang string, sign int")
    labels_df = broadcast_if_small(
        create_small_dataframe(labelled_df.sparkSession, label_rows, schema),
        len(label_rows),
    )
    classifiers_df = (
        examples.join(labels_df, "lang")
        .groupBy("contest")
        .applyInArrow(
            lambda group: _fit_linear_svm(group, cost),
            "contest long, weights array<float>",
        )
    )
    weights = flat(classifiers_df.toArrow().sort_by("contest")["weights"])
    return LanguageModel(model_families, weights.reshape(-1, 1 << FEATURE_BITS))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` column and its confidence `score`, from 0 to 1.

    Predictions depend only on the full `text`, so duplicate rows get the same result. Null texts
    and texts without letters get `und` with score 0, as do all texts if the model is empty.
    Voting ties are broken by the highest minimum pairwise margin, then alphabetically.
    """
    predict = _make_predictor(docs, model)
    return with_computed(
        docs, predict, "lang_pred string, score double", as_valid_utf8()
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, in `languages` (any, if None) that score at least `min_score`."""
    predict = _make_predictor(docs, model)
    allowed_languages = list(
        sum(model.families, ()) if languages is None else languages
    )

    def compute_mask(texts: pa.Array) -> list[np.ndarray]:
        predictions, scores = predict(texts)
        return [np.isin(predictions, allowed_languages) & (scores >= min_score)]

    mask_col = temp_column_name()
    flagged_df = with_computed(
        docs, compute_mask, f"{mask_col} boolean", as_valid_utf8()
    )
    return flagged_df.filter(col(mask_col)).drop(mask_col)


def _count_classifiers(families: Families) -> list[int]:
    """Return the number of classifiers between families, followed by the number within each."""
    return [math.comb(len(classes), 2) for classes in (families, *families)]


def _merge_similar_families(
    families: Families, examples: DataFrame, most_machines: int
) -> Families:
    """Greedily merge the most similar families until at most `most_machines` classifiers remain.

    Only merges that reduce the classifier count are considered.
    """
    n = sum(map(len, families))
    limit_error = ValueError(f"{n} languages need more than {most_machines} machines")
    # Equal-sized families need the fewest classifiers. This also bounds the profiles collected.
    if (
        min(math.comb(k, 2) + n * (n / k - 1) / 2 for k in range(1, n + 1))
        > most_machines
    ):
        raise limit_error
    means = examples.groupBy("lang").applyInArrow(
        _mean_profile, "lang string, mean array<float>"
    )
    means = means.toArrow()
    mean_by_language = dict(
        zip(means["lang"].to_pylist(), flat(means["mean"]).reshape(n, -1))
    )
    centroids = np.array(
        [sum(mean_by_language[language] for language in family) for family in families]
    )
    gram_matrix = centroids @ centroids.T
    merged = list(families)
    while sum(_count_classifiers(merged)) > most_machines:
        sizes = list(map(len, merged))
        norms = np.sqrt(gram_matrix.diagonal())
        reduces_count = np.triu(np.outer(sizes, sizes) < len(merged) - 1, 1)
        if not reduces_count.any():
            raise limit_error
        similarities = np.where(reduces_count, gram_matrix / np.outer(norms, norms), -1)
        i, j = np.unravel_index(similarities.argmax(), similarities.shape)
        merged[i] = tuple(sorted(merged[i] + merged.pop(j)))
        gram_matrix[i] += gram_matrix[j]
        gram_matrix[:, i] += gram_matrix[:, j]
        gram_matrix = np.delete(np.delete(gram_matrix, j, axis=0), j, axis=1)
    return tuple(merged)


def _mean_profile(examples: pa.Table) -> pa.Table:
    sums = np.bincount(
        flat(examples["features"]), flat(examples["values"]), 1 << FEATURE_BITS
    )
    mean = to_list_array(
        np.array([0, len(sums)]), (sums / len(examples)).astype(np.float32)
    )
    return pa.table({"lang": examples["lang"][:1], "mean": mean})


def _ngram_profiles(column: pa.Array) -> np.ndarray:
    """Return the square-rooted relative frequencies of each text's hashed 2- to 4-byte n-grams."""
    texts = TextBatch.of(pc.utf8_lower(column))
    padded = np.frombuffer(b"   " + texts.raw.replace(b"\n", b" "), np.uint8)
    n_bins = len(texts) << FEATURE_BITS
    counts = np.zeros(n_bins, np.float32)
    for start in range(0, len(texts.raw), PROFILE_CHUNK_BYTES):
        chunk = padded[start : start + PROFILE_CHUNK_BYTES + 3].astype("u4")
        offsets = texts.offsets - start
        ngrams = chunk[3:]
        bin_ids = np.empty((3, len(chunk) - 3), np.int64)
        row_offsets = segment_ids(np.diff(offsets.clip(0, len(ngrams)))) << FEATURE_BITS
        for lag in (1, 2, 3):
            ngrams = ngrams | (chunk[3 - lag : -lag] << np.uint32(8 * lag))
            hashes = (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
            np.add(row_offsets, hashes, out=bin_ids[lag - 1])
            # An n-gram may start at the preceding separator but must not overlap the previous text.
            invalid = offsets[:-1, None] + np.arange(lag - 1)
            bin_ids[lag - 1, invalid[(invalid >= 0) & (invalid < len(ngrams))]] = n_bins
        counts += np.bincount(bin_ids.ravel(), minlength=n_bins + 1)[:n_bins]
    counts = counts.reshape(len(texts), -1)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _sparse_ngram_profiles(column: pa.Array) -> list[pa.Array]:
    profiles = _ngram_profiles(column)
    rows, features = np.nonzero(profiles)
    offsets = np.searchsorted(rows, np.arange(len(column) + 1))
    return [
        to_list_array(offsets, features),
        to_list_array(offsets, profiles[rows, features]),
    ]


def _fit_linear_svm(examples: pa.Table, cost: float) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by("draw")
    split_indices = lengths_to_offsets(list_lengths(examples["features"]))[1:-1]
    features = np.split(flat(examples["features"]), split_indices)
    values = np.split(flat(examples["values"]), split_indices)
    labels = examples["sign"].to_pylist()
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    diag_term = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(100):
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            margin = labels[i] * float(weights.take(features[i]) @ values[i])
            step = max((1 - margin - diag_term * duals[i]) / (1 + diag_term), -duals[i])
            if step:
                duals[i] += step
                weights[features[i]] += step * labels[i] * values[i]
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    weights_array = to_list_array(np.array([0, len(weights)]), weights)
    return pa.table({"contest": examples["contest"][:1], "weights": weights_array})


def _vote(margins: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-voted class and the confidence from its minimum pairwise margin."""
    pairwise_margins = np.full((len(margins), n_classes, n_classes), np.inf)
    i, j = np.triu_indices(n_classes, 1)
    pairwise_margins[:, i, j], pairwise_margins[:, j, i] = margins, -margins
    confidence = sigmoid(MARGIN_LOG_ODDS * pairwise_margins.min(axis=2))
    predictions = np.argmax((pairwise_margins > 0).sum(axis=2) + confidence / 2, axis=1)
    return predictions, confidence[np.arange(len(margins)), predictions]


def _make_predictor(docs: DataFrame, model: LanguageModel):
    """Broadcast the model weights and return a function that maps texts to languages and scores."""
    families = model.families
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    split_indices = np.cumsum(_count_classifiers(families))

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if not families or not len(valid_rows):
            return languages, scores
        profiles = _ngram_profiles(texts.take(valid_rows))
        family_weights, *language_weights = np.split(
            broadcast_weights.value, split_indices[:-1]
        )
        family_ids, family_scores = _vote(
            np.einsum("tf,mf->tm", profiles, family_weights), len(families)
        )
        for family_id in np.unique(family_ids):
            rows = np.flatnonzero(family_ids == family_id)
            members = np.array(families[family_id], object)
            margins = np.einsum(
                "tf,mf->tm", profiles[rows], language_weights[family_id]
            )
            language_ids, language_scores = _vote(margins, len(members))
            languages[valid_rows[rows]] = members[language_ids]
            scores[valid_rows[rows]] = family_scores[rows] * language_scores
        return languages, scores

    return predict
