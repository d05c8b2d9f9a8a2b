"""Per-language interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model uses UTF-8 byte n-grams with digits normalized to 0, so it needs no tokenizer and has no
out-of-vocabulary words. Spark counts every n-gram of the deduplicated texts, without pruning. For
a byte `w` with context `h`, and `h'` the context without its first byte,

    p(w | h) = share(h w) + backoff(h) * p(w | h')

where `share` is the discounted probability (0 for an unseen n-gram) and `backoff` is the backoff
weight (1 for an unseen context). The model is a table of sorted arrays of hash keys and values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from roadair.llm import arrays
from roadair.llm.arrays import GOLDEN_GAMMA, flat, mix64
from roadair.llm.copies import DuplicateGroups
from roadair.llm.frames import broadcast_if_small, stored, as_string, with_computed
from roadair.llm.sharing import ROW_BYTES
from roadair.llm.text import LOW_BYTE_MASKS, TextBatch, chunks, uint64_windows

# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF
N_SYMBOLS = 256

# An n-gram and its position within a chunk must fit into one 64-bit sort key.
HIGHEST_ORDER = 5
POSITION_BITS = 21
NGRAM_CHUNK_BYTES = 1 << POSITION_BITS

# A task flushes its partial counts once its buffer exceeds this many n-grams.
MAX_BUFFERED_NGRAMS = 2_000_000

ENTRIES_PER_ARRAY = 1 << 16

# A model with more entries (12 bytes each) is joined with the documents instead of broadcast.
MAX_BROADCAST_ENTRIES = 6_000_000

_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")

Lookup = Callable[[np.ndarray, float], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. `arrays` has a row per hash range (`part`): sorted `keys` and their `values`."""

    arrays: DataFrame
    order: int
    n_entries: int


def fit_ngram_model(
    docs: DataFrame, order: int = HIGHEST_ORDER, copies: DuplicateGroups | None = None
) -> NgramModel:
    """Fit a model per `lang` on the full `text`. Null text is empty; null `lang` is its own group.

    Only one text per group of exact and near duplicates is counted, to avoid memorization. The
    duplicate groups are computed from `docs` unless they are passed as `copies`.
    """
    if not 1 <= order <= HIGHEST_ORDER:
        raise ValueError(f"order must be from 1 to {HIGHEST_ORDER}")
    texts = (copies or DuplicateGroups.of(docs)).one_of_each(docs)
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "language long, gram long, n long",
    )
    counts = stored(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n")),
        "gram-counts",
    )
    entries = _estimate_parameters(
        stored(_adjusted_counts(counts, order), "gram-orders")
    )
    entries = stored(
        entries.mapInArrow(_hash_entries, "key long, value float"), "gram-entries"
    )
    n_entries = entries.count()
    part_bits = max((n_entries // ENTRIES_PER_ARRAY).bit_length(), 8)
    parts = entries.groupBy(shiftright("key", 64 - part_bits).alias("part"))
    sorted_entries = parts.agg(
        sort_array(collect_list(struct("key", "value"))).alias("entry")
    )
    model = sorted_entries.selectExpr(
        "part", "entry.key AS keys", "entry.value AS values"
    )
    return NgramModel(stored(model, "ngram-model"), order, n_entries)


def with_surprisal(
    docs: DataFrame,
    model: NgramModel,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Add `surprise`, the negative log-probability of `text` and its end marker given `lang`.

    Replaces any existing column of that name. Unseen languages use a uniform byte distribution.
    A model with up to `broadcast_entries` entries is broadcast. Otherwise, documents are split into
    shards of about `shard_bytes`, each joined with the entries it needs; the result is the same.
    """
    order = model.order
    if model.n_entries <= broadcast_entries:
        parts = model.arrays.toArrow().sort_by("part")
        sc = docs.sparkSession.sparkContext
        model_broadcast = sc.broadcast((flat(parts["keys"]), flat(parts["values"])))
        return with_computed(
            docs,
            lambda texts, langs: [
                _compute_surprisals(
                    texts, langs, order, _make_lookup(*model_broadcast.value)
                )
            ],
            "surprise double",
            as_string(),
            as_string("lang"),
            chunk_bytes=NGRAM_CHUNK_BYTES - (1 << 16),
            chunk_rows=1 << 13,
            once=False,
        )

    def get_required_keys(rows: pa.Table) -> pa.Table:
        required_keys = [np.empty(0, np.int64)]

        def record_keys(keys: np.ndarray, default: float) -> np.ndarray:
            required_keys.append(keys)
            return np.ones(len(keys))

        _compute_surprisals(rows["text"], rows["lang"], order, record_keys)
        keys = np.unique(np.concatenate(required_keys))
        return pa.table({"shard": pa.repeat(rows["shard"][0], len(keys)), "key": keys})

    def score_shard(rows: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("key")
        lookup = _make_lookup(np.asarray(entries["key"]), np.asarray(entries["value"]))
        surprisals = _compute_surprisals(rows["text"], rows["lang"], order, lookup)
        return rows.drop_columns("shard").append_column(
            "surprise", pa.array(surprisals)
        )

    total_bytes = docs.agg(
        F.sum(coalesce(octet_length(as_string()), lit(0)) + ROW_BYTES)
    ).first()[0]
    passthrough = docs.drop("text", "surprise")
    payload = struct(*(passthrough[i] for i in range(len(passthrough.columns))))
    packed = docs.select(
        as_string().alias("text"),
        as_string("lang").alias("lang"),
        payload.alias("rest"),
    )
    shard = pmod(
        xxhash64("text", to_json("rest")), (total_bytes or 0) // shard_bytes + 1
    )
    shards = packed.withColumn("shard", shard).groupBy("shard")
    entries = model.arrays.select(
        inline(arrays_zip("keys", "values")).alias("key", "value")
    )
    shard_entries = shards.applyInArrow(get_required_keys, "shard long, key long").join(
        entries, "key"
    )
    schema = packed.withColumn("surprise", lit(None).cast("double")).schema
    scored = shards.cogroup(shard_entries.groupBy("shard")).applyInArrow(
        score_shard, schema
    )
    return scored.select("rest.*", "text", "surprise")


def _group_by_language(
    texts: pa.Array, langs: pa.Array
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Yield the language hash, row indices and texts for each language in a batch."""
    rows_by_lang: dict[str | None, list[int]] = {}
    for row, name in enumerate(langs.to_pylist()):
        rows_by_lang.setdefault(name, []).append(row)
    for name, rows in rows_by_lang.items():
        digest = hashlib.blake2b(repr(name).encode(), digest_size=8).digest()
        yield int.from_bytes(digest, signed=True), np.array(rows), texts.take(rows)


def _iter_ngrams(
    column: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the n-gram ending at each byte or end marker, and each text's offset.

    Each n-gram is packed into a little-endian integer, so its first byte is the least significant.
    """
    texts = TextBatch.of(column)
    data = np.frombuffer(texts.raw.translate(_DIGITS_AS_ZERO), np.uint8).copy()
    data[texts.offsets[1:] - 1] = END
    windows = uint64_windows(bytes(order - 1) + data.tobytes())
    padding = np.uint64(int.from_bytes(bytes([START]) * 8))
    for start in range(0, len(data), NGRAM_CHUNK_BYTES):
        ngrams = (
            windows[start : min(start + NGRAM_CHUNK_BYTES, len(data))]
            & LOW_BYTE_MASKS[order]
        )
        for position in range(order - 1):
            to_pad = (texts.offsets[:-1] + position - start)[texts.lengths >= position]
            to_pad = to_pad[(to_pad >= 0) & (to_pad < len(ngrams))]
            pad_mask = LOW_BYTE_MASKS[order - 1 - position]
            ngrams[to_pad] = ngrams[to_pad] & ~pad_mask | padding & pad_mask
        yield ngrams, np.clip(texts.offsets - start, 0, len(ngrams))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["language", "gram"], use_threads=False
        )
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer: list[pa.Table] = []
    for batch in batches:
        for language, _, texts in _group_by_language(batch["text"], batch["lang"]):
            for rows in chunks(texts, NGRAM_CHUNK_BYTES - (1 << 16), 1 << 16):
                for ngrams, _ in _iter_ngrams(texts[rows], order):
                    ngrams.sort()
                    runs = arrays.run_offsets(ngrams)
                    distinct = ngrams[runs[:-1]].view(np.int64)
                    columns = [
                        np.full(len(distinct), language),
                        distinct,
                        np.diff(runs),
                    ]
                    buffer.append(pa.table(columns, names=["language", "gram", "n"]))
                    if sum(map(len, buffer)) > MAX_BUFFERED_NGRAMS:
                        yield from merge_counts(buffer).to_batches()
                        buffer = []
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding bytes).

    N-grams that begin with `START` keep their raw counts, since only padding can precede them.
    """
    levels = [counts.withColumn("order", lit(order))]
    for length in range(order - 1, 0, -1):
        lower_order = levels[-1].withColumn("gram", shiftright("gram", 8))
        n = F.sum(when(col("gram") % 256 == START, col("n")).otherwise(1)).alias("n")
        levels.append(
            lower_order.groupBy("language", "gram").agg(n, lit(length).alias("order"))
        )
    return reduce(DataFrame.union, levels)


def _estimate_discount(count: int) -> Column:
    """Estimate the discount from counts of counts, falling back to `count / 2` if out of range."""
    n1, n2, n_k, n_k_plus_1 = (
        count_if(col("n") == n) for n in (1, 2, count, count + 1)
    )
    base_discount = try_divide(n1, n1 + 2 * n2)
    estimate = count - (count + 1) * base_discount * try_divide(n_k_plus_1, n_k)
    return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)


def _estimate_parameters(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and one `backoff` weight per context."""
    discount_array = array(*map(_estimate_discount, (1, 2, 3))).alias("discounts")
    discounts = stored(
        ngrams.groupBy("language", "order").agg(discount_array), "gram-discounts"
    )
    discount = get("discounts", (least("n", lit(3)) - 1).cast("int"))
    # Frequent contexts cannot skew this window: each has at most one n-gram per byte value.
    context_window = Window.partitionBy("language", "order", "context")
    total = F.sum("n").over(context_window)
    is_first = col("gram") == F.min("gram").over(context_window)
    return (
        ngrams.join(
            broadcast_if_small(discounts, discounts.count()), ["language", "order"]
        )
        .withColumn("context", expr("gram & (shiftleft(1L, 8 * (order - 1)) - 1)"))
        .select(
            "language",
            "order",
            "gram",
            "context",
            ((col("n") - discount) / total).alias("share"),
            when(is_first, F.sum(discount).over(context_window) / total).alias(
                "backoff"
            ),
        )
    )


def _keys(language, order, ngrams: np.ndarray, is_context: bool) -> np.ndarray:
    type_tag = np.asarray(2 * order + is_context).astype(np.uint64) << np.uint64(56)
    return mix64(
        (ngrams | type_tag) * GOLDEN_GAMMA + np.asarray(language).view(np.uint64)
    ).view(np.int64)


def _hash_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key_col, value_col in (("gram", "share"), ("context", "backoff")):
            rows = batch.select(["language", "order", key_col, value_col]).drop_null()
            language, order, ngrams, values = map(np.asarray, rows.columns)
            keys = _keys(language, order, ngrams.view(np.uint64), key_col == "context")
            yield pa.record_batch({"key": keys, "value": values.astype(np.float32)})


def _make_lookup(keys: np.ndarray, values: np.ndarray) -> Lookup:
    """Build a binary search lookup over sorted `keys` that returns `default` for missing keys."""

    def lookup(query_keys: np.ndarray, default: float) -> np.ndarray:
        result = np.full(len(query_keys), default)
        if len(keys):
            order = np.argsort(query_keys)
            indices = np.minimum(
                np.searchsorted(keys, query_keys[order]), len(keys) - 1
            )
            result[order] = np.where(
                keys[indices] == query_keys[order], values[indices], default
            )
        return result

    return lookup


def _compute_probabilities(
    language: int, order: int, ngrams: np.ndarray, lookup: Lookup
) -> np.ndarray:
    """Return `p(last byte | context)` for each n-gram, looking up each distinct n-gram once."""
    if not order:
        return np.full(len(ngrams), 1 / N_SYMBOLS)
    bits = np.uint64(POSITION_BITS)
    sort_keys = np.sort(ngrams << bits | np.arange(len(ngrams), dtype=np.uint64))
    runs = arrays.run_offsets(sort_keys >> bits)
    distinct = sort_keys[runs[:-1]] >> bits
    discounted_probs = lookup(_keys(language, order, distinct, False), 0.0)
    backoff = lookup(
        _keys(language, order, distinct & LOW_BYTE_MASKS[order - 1], True), 1.0
    )
    lower_order_probs = _compute_probabilities(
        language, order - 1, distinct >> np.uint64(8), lookup
    )
    probs = np.empty(len(ngrams))
    positions = (sort_keys & np.uint64(NGRAM_CHUNK_BYTES - 1)).view(np.int64)
    probs[positions] = np.repeat(
        discounted_probs + backoff * lower_order_probs, np.diff(runs)
    )
    return probs


def _compute_surprisals(
    column: pa.Array, langs: pa.Array, order: int, lookup: Lookup
) -> np.ndarray:
    surprisals = np.zeros(len(column))
    for language, rows, texts in _group_by_language(column, langs):
        for ngrams, offsets in _iter_ngrams(texts, order):
            probs = _compute_probabilities(language, order, ngrams, lookup)
            surprisals[rows] -= arrays.segment_sums(np.log(probs), offsets)
    return surprisals
