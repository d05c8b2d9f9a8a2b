"""Toxic span tagging with a linear-chain conditional random field (CRF).

The CRF is trained on texts with labelled spans. When only document-level labels are available,
`label_tokens` derives weak token labels from them. Forward-backward inference then gives each
token's probability of being toxic, which determines the toxic spans and the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    octet_length,
    when,
    xxhash64,
)

from roadair.llm import arrays, crf
from roadair.llm.arrays import GOLDEN_GAMMA, mix64, segment_sums, sigmoid
from roadair.llm.frames import (
    broadcast_if_small,
    as_valid_utf8,
    stored,
    as_string,
    uniform,
    with_computed,
)
from roadair.llm.text import (
    ALPHANUMERIC,
    LOW_BYTE_MASKS,
    TextBatch,
    WordSpans,
    chunks,
    uint64_windows,
)

FEATURE_BITS = 21

# A word's *cues* are the word itself and its prefixes of these byte lengths, which approximate stems.
STEM_BYTES = (4, 5, 6, 7, 8)

# Each toxic text contributes this many of its highest-lift cues to the lexicon, plus ties.
MAX_CUES_PER_TEXT = 3

_SPANS_TYPE = "array<struct<start:long,stop:long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters: hashed feature `weights` and the `coupling` between adjacent toxic tokens.

    `pooling` holds the logistic regression coefficients that map a text's marginals to its score.
    """

    weights: np.ndarray
    coupling: float
    pooling: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, bytes_per_class: int = 8 << 20
) -> DataFrame:
    """Return a deterministic stratified sample of distinct texts with `toxic` and class `weight`.

    `labels` maps `doc_id` to `toxic` (0 or 1) for some documents. Null ids and labels are dropped,
    and conflicting labels resolve to 1. Each class contributes whole texts totalling about
    `bytes_per_class`. Sampling uses only ids and sizes, so only the sampled texts are shuffled.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    size = coalesce(octet_length(as_string()), lit(0)) + 64
    doc_sizes = docs.select("doc_id", size.alias("size")).join(
        doc_labels.dropna(), "doc_id"
    )
    doc_sizes = stored(doc_sizes, "toxicity-labels")
    class_bytes = dict(doc_sizes.groupBy("toxic").agg(F.sum("size")).collect())
    toxic_weight, clean_weight = (
        max(class_bytes.get(label, 0) / bytes_per_class, 1.0) for label in (True, False)
    )
    weighted = doc_sizes.withColumn(
        "weight", when(col("toxic"), toxic_weight).otherwise(clean_weight)
    )
    sampled_ids = (
        weighted.filter(uniform("doc_id") * col("weight") < 1).drop("size").distinct()
    )
    texts = docs.select("doc_id", coalesce(as_string(), lit("")).alias("text"))
    sample = texts.join(
        broadcast_if_small(sampled_ids, sampled_ids.count()), "doc_id"
    ).drop("doc_id")
    return stored(
        sample.withColumn("text", as_valid_utf8()).distinct(), "toxicity-sample"
    )


def label_tokens(
    sample: DataFrame, min_texts: int = 3, min_lift: float = 20.0
) -> DataFrame:
    """Add `spans` to a `labelled_sample`, marking the words in toxic texts that predict the label.

    A cue is predictive if it occurs in at least `min_texts` toxic texts and is at least `min_lift`
    times as common in toxic texts as in clean ones. Only cues that rank highest in some text are
    used. This filters out harmless words that merely co-occur with an insult in duplicated text.
    """
    with_cues = with_computed(sample, _distinct_cues, "cues array<long>", as_string())
    occurrences = with_cues.select(
        xxhash64("text").alias("text"), "toxic", explode("cues")
    )
    occurrences = occurrences.toDF("text", "toxic", "cue")
    n_toxic, n_clean = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    toxic_doc_freq = count_if("toxic")
    clean_doc_freq = count_if(~col("toxic"))
    lift = (toxic_doc_freq / max(n_toxic, 1)) / (
        (clean_doc_freq + 0.5) / (n_clean + 0.5)
    )
    predictive_cues = (
        occurrences.groupBy("cue")
        .agg(lift.alias("lift"), toxic_doc_freq.alias("texts"))
        .filter((col("texts") >= min_texts) & (col("lift") >= min_lift))
    )
    rank = dense_rank().over(Window.partitionBy("text").orderBy(desc("lift")))
    ranked = (
        occurrences.filter("toxic")
        .join(predictive_cues, "cue")
        .withColumn("rank", rank)
    )
    top_cues = ranked.filter(col("rank") <= MAX_CUES_PER_TEXT).select("cue").distinct()
    lexicon = np.sort(np.asarray(top_cues.toArrow()["cue"])).view(np.uint64)

    def label_spans(texts: pa.Array, toxic: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts)
        in_lexicon = np.isin(_hash_cues(words), lexicon).any(axis=0)
        return [
            _mask_to_spans(
                words, in_lexicon & toxic.to_numpy(zero_copy_only=False)[words.rows]
            )
        ]

    return with_computed(
        sample, label_spans, f"spans {_SPANS_TYPE}", as_string(), col("toxic")
    )


def fit_toxicity_model(
    examples: DataFrame, epochs: int = 4, learning_rate: float = 0.5
) -> ToxicityModel:
    """Fit the model on a bounded sample with `text`, its toxic `spans`, `toxic` and `weight`.

    Spans are half-open code point offsets, and label the tokens that start inside them. The CRF
    likelihood is maximised with mini-batch AdaGrad. With no toxic examples, every text scores low;
    with no examples at all, every text scores just under 0.5.
    """
    sort_key = uniform("text", "toxic").alias("draw")
    table = (
        examples.select("text", "spans", "toxic", "weight", sort_key)
        .toArrow()
        .sort_by("draw")
    )
    batches = []
    for rows in chunks(table["text"], 1 << 16, max(len(table) // 100, 1)):
        words = _tokenize(table["text"][rows])
        features = _extract_features(words).astype(np.int32)
        batches.append(
            (features, _spans_to_mask(words, table["spans"][rows]), words.offsets)
        )

    # The last weight is the coupling. The first is the bias, initialised to a low toxicity prior.
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    grad_sq_sums = np.full((1 << FEATURE_BITS) + 1, 0.1)
    weights[0] = -7.0
    gradient = np.zeros_like(weights)
    for features, token_labels, offsets in batches * epochs:
        token_probs, pair_probs = _marginals(features, offsets, weights, weights[-1])
        has_previous = _has_previous_token(offsets)
        np.add.at(
            gradient,
            features.ravel(),
            np.tile(token_probs - token_labels, len(features)),
        )
        gradient[-1] = (pair_probs - (token_labels & np.roll(token_labels, 1)))[
            has_previous
        ].sum()
        active_ids = np.append(features, -1)
        active_grad = gradient[active_ids]
        grad_sq_sums[active_ids] += active_grad**2
        weights[active_ids] -= (
            learning_rate * active_grad / np.sqrt(grad_sq_sums[active_ids])
        )
        gradient[active_ids] = 0

    doc_features = [np.empty((0, 3))]
    for features, _, offsets in batches:
        doc_features.append(
            _pooling_features(
                _marginals(features, offsets, weights, weights[-1])[0], offsets
            )
        )
    doc_labels, sample_weights = (
        np.asarray(table[name], float) for name in ("toxic", "weight")
    )
    pooling = _fit_pooling(np.concatenate(doc_features), doc_labels, sample_weights)
    return ToxicityModel(weights[:-1].astype(np.float32), float(weights[-1]), pooling)


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `toxic_spans` columns, replacing any existing ones.

    A span is a run of tokens that each have a toxicity probability above 0.5, as half-open code
    point offsets. Each row is scored on its full `text` alone, so duplicate rows get the same
    result. A text that is null or has no tokens gets no spans and the baseline score.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    coupling, pooling = model.coupling, model.pooling

    def tag_batch(texts: pa.Array) -> list:
        words = _tokenize(texts)
        token_probs, _ = _marginals(
            _extract_features(words), words.offsets, broadcast_weights.value, coupling
        )
        log_odds = (_pooling_features(token_probs, words.offsets) * pooling).sum(axis=1)
        return [
            np.round(sigmoid(log_odds), 9),
            _mask_to_spans(words, token_probs > 0.5),
        ]

    return with_computed(
        docs, tag_batch, f"score double, toxic_spans {_SPANS_TYPE}", as_valid_utf8()
    )


def _tokenize(column: pa.Array) -> WordSpans:
    """Split texts into lowercase alphanumeric words. Lowercasing preserves code point offsets."""
    return TextBatch.of(pc.utf8_lower(column)).words(ALPHANUMERIC)


def _hash_cues(words: WordSpans) -> np.ndarray:
    """Return one row of whole-word hashes, and one row of prefix hashes per stem length."""
    prefixes = uint64_windows(words.texts.raw)[words.starts]
    prefixes &= LOW_BYTE_MASKS[np.minimum(words.stops - words.starts, 8)]
    stems = [
        ((prefixes & LOW_BYTE_MASKS[n]) * GOLDEN_GAMMA + np.uint64(n)) * GOLDEN_GAMMA
        for n in STEM_BYTES
    ]
    return np.stack([words.hashes(), *stems])


def _distinct_cues(texts: pa.Array) -> list[pa.Array]:
    words = _tokenize(texts)
    cues_by_text = np.split(
        _hash_cues(words).view(np.int64), words.offsets[1:-1], axis=1
    )
    sorted_cues = (np.sort(cues, axis=None) for cues in cues_by_text)
    return [
        pa.array(
            [cues[arrays.run_start_mask(cues)] for cues in sorted_cues],
            pa.list_(pa.int64()),
        )
    ]


def _has_previous_token(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are not first in their text."""
    has_previous = np.ones(offsets[-1] + 1, bool)
    has_previous[offsets] = False
    return has_previous[:-1]


def _extract_features(words: WordSpans) -> np.ndarray:
    """Return each token's feature indices: the bias, its cues, and the previous and next words."""
    cues = _hash_cues(words)
    has_previous = _has_previous_token(words.offsets)
    prev_hashes = mix64(np.roll(cues[0], 1) * has_previous + np.uint64(1))
    next_hashes = mix64(np.roll(cues[0] * has_previous, -1) + np.uint64(2))
    hashes = np.vstack([np.zeros_like(prev_hashes), cues, prev_hashes, next_hashes])
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _marginals(
    features: np.ndarray, offsets: np.ndarray, weights: np.ndarray, coupling: float
):
    return crf.marginals(
        weights.take(features).sum(axis=0), coupling * _has_previous_token(offsets)
    )


def _to_code_point_offsets(
    texts: TextBatch, positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Convert byte positions in the batch to code point offsets within their texts."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    ends, starts = (
        x - np.searchsorted(continuations, x) for x in (positions, texts.offsets[rows])
    )
    return ends - starts


def _mask_to_spans(words: WordSpans, mask: np.ndarray) -> pa.Array:
    continues_span = mask & np.roll(mask, 1) & _has_previous_token(words.offsets)
    first = np.flatnonzero(mask & ~continues_span)
    last = np.flatnonzero(mask & ~np.roll(continues_span, -1))
    rows = words.texts.rows_at(words.starts[first])
    start, stop = _to_code_point_offsets(
        words.texts, np.stack([words.starts[first], words.stops[last]]), rows
    )
    return arrays.build_span_lists(rows, len(words.texts), start=start, stop=stop)


def _spans_to_mask(words: WordSpans, spans: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the tokens that start inside a span of their text."""
    span_rows = arrays.segment_ids(arrays.list_lengths(spans)) << 32
    flat_spans = pc.list_flatten(spans)
    rows = words.rows
    token_starts = rows << 32 | _to_code_point_offsets(words.texts, words.starts, rows)
    n_opened, n_closed = (
        np.searchsorted(
            np.sort(span_rows + pc.struct_field(flat_spans, field)),
            token_starts,
            "right",
        )
        for field in ("start", "stop")
    )
    return n_opened > n_closed


def _pooling_features(token_probs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's intercept term and log-scaled count and percentage of toxic tokens.

    Probabilities are squared so that many low-probability tokens do not add up in a long text.
    """
    soft_counts = segment_sums(token_probs**2, offsets)
    percent = 100 * soft_counts / (np.diff(offsets) + 10)
    return np.column_stack(
        [np.ones(len(soft_counts)), *np.log1p([20 * soft_counts, 20 * percent])]
    )


def _fit_pooling(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a lightly L2-regularised logistic regression using damped Newton steps."""
    prior = np.array([-0.01, 0.0, 0.0])
    coefs = prior.copy()
    sample_weights = sample_weights / sample_weights.min(initial=np.inf)
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (probs - labels)) + coefs - prior
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.eye(3)
        coefs -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefs
