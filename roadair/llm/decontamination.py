"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of word shingles. A document span can only reach
the containment threshold if it has one of the window's rarest shingles, so only that prefix of the
set is indexed and joined (Chaudhuri, Ganti and Kaushik, ICDE 2006). Length and positional filters
then leave a few window-sized candidate spans, which are verified for containment.

The corpus is scanned twice, to count shingles and to join, and is neither shuffled nor copied. A
large benchmark is joined block by block, keeping only the hits. The hits are then joined back to
the corpus, which is shuffled once if there are too many to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from roadair.llm import arrays
from roadair.llm.arrays import KeyIndex, concat_ranges
from roadair.llm.frames import (
    broadcast_if_small,
    temp_column_name,
    stored,
    as_string,
    with_computed,
)
from roadair.llm.text import ALPHANUMERIC, TextBatch, WordSpans, chunks, shingle_hashes
from roadair.operators.frames import NUM_SALT_BUCKETS

# Maximum number of candidates a task verifies at a time.
CANDIDATES_PER_STEP = 1 << 16

_SPANS = "array<struct<start:long,stop:long>>"
_OVERLAP = f"struct<n_words:long,n_hit:long,spans:{_SPANS},items:array<string>>"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for matching benchmark text and flagging a document as contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches
    a document span of the same length that has at least a `containment` fraction of its shingles,
    each shifted by no more than the number of allowed misses; 1 requires an exact match. A document
    is contaminated if matching spans cover at least `contaminated_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    contaminated_percent: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment lies in (0, 1]"
            )

    def width(self, n_words: int) -> int:
        """Return the shingle width, in words, for a window of `n_words`."""
        return min(self.shingle_words, n_words)

    def may_miss(self, n_shingles: int) -> int:
        """Return how many of a window's shingles may be missing from a matching span."""
        return n_shingles - max(math.ceil(self.containment * n_shingles - 1e-9), 1)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark` (columns `item_id` and `text`).

    Adds or replaces the columns `n_words`, `hit_spans` (half-open ranges of word indices),
    `n_hit`, `item_ids` (distinct, as sorted strings) and `contaminated`.

    Each row is evaluated independently on its full `text`, so ids may be duplicated or null. Null
    or empty text yields no words or windows. An item with a null id produces hits but is omitted
    from `item_ids`. The benchmark is indexed and broadcast in blocks of about `block_bytes` of
    text, each requiring its own corpus scans; the number of blocks does not affect the result.
    """
    overlap_col = temp_column_name()
    overlap = col(overlap_col)
    output_columns = {
        "n_words": overlap["n_words"],
        "hit_spans": overlap["spans"],
        "n_hit": overlap["n_hit"],
        "item_ids": array_sort(array_distinct(array_compact(overlap["items"]))),
        "contaminated": _is_contaminated(overlap, rule),
    }
    return (
        _with_overlap(docs, benchmark, rule, block_bytes, overlap_col)
        .withColumns(output_columns)
        .drop(overlap_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows that `find_overlaps` flags as contaminated, leaving the rest unchanged."""
    overlap_col = temp_column_name()
    annotated = _with_overlap(docs, benchmark, rule, block_bytes, overlap_col)
    return annotated.filter(~_is_contaminated(col(overlap_col), rule)).drop(overlap_col)


def _is_contaminated(overlap: Column, rule: OverlapRule) -> Column:
    n_hit = overlap["n_hit"]
    return (n_hit > 0) & (100 * n_hit >= rule.contaminated_percent * overlap["n_words"])


def _with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule,
    block_bytes: int,
    name: str,
) -> DataFrame:
    """Add the overlap struct column `name`. The pass for block 0 merges the other blocks' hits."""
    items = benchmark.select(
        as_string("item_id").alias("item_id"), as_string().alias("text")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = max(math.ceil(total_bytes / block_bytes), 1)

    def match_block(df: DataFrame, block: int, earlier: Column) -> DataFrame:
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        block_items = (
            items.filter(in_block & col("text").isNotNull()).distinct().toArrow()
        )
        matcher = _build_block_matcher(docs, block_items, rule)
        return with_computed(df, matcher, f"{name} {_OVERLAP}", as_string(), earlier)

    no_hits = _unmerged_hits(array(), array())
    if n_blocks == 1:
        return match_block(docs, 0, no_hits)

    key_col = temp_column_name()
    overlap = col(name)
    join_key = _text_join_key(docs)

    def find_block_hits(block: int) -> DataFrame:
        matched = match_block(docs, block, no_hits).filter(overlap["n_hit"] > 0)
        return stored(
            matched.select(join_key.alias(key_col), overlap).distinct(), "block-hits"
        )

    hits = reduce(DataFrame.union, map(find_block_hits, range(1, n_blocks)))
    spans, item_ids = (
        flatten(collect_list(overlap[field])) for field in ("spans", "items")
    )
    hits = stored(
        hits.groupBy(key_col).agg(_unmerged_hits(spans, item_ids).alias(name)), "hits"
    )
    n_entries = hits.agg(
        F.sum(size(overlap["spans"]) + size(overlap["items"]))
    ).first()[0]
    joined = docs.join(
        broadcast_if_small(hits, n_entries or 0), join_key == col(key_col), "left"
    )
    return match_block(joined.drop(key_col), 0, coalesce(overlap, no_hits))


def _unmerged_hits(spans: Column, items: Column) -> Column:
    """Build an overlap struct with unmerged spans and placeholder word counts of zero."""
    return struct(lit(0), lit(0), spans, items).cast(_OVERLAP)


def _text_join_key(docs: DataFrame) -> Column:
    """Hash the text into a join key, salted by `doc_id` if present to reduce skew from duplicates."""
    salt = (
        pmod(xxhash64("doc_id"), NUM_SALT_BUCKETS)
        if "doc_id" in docs.columns
        else lit(0)
    )
    return concat_ws("-", sha2(as_string(), 256), salt)


def _tokenize(column: pa.Array) -> WordSpans:
    return TextBatch.of(column).lower().words(ALPHANUMERIC)


def _build_block_matcher(docs: DataFrame, items: pa.Table, rule: OverlapRule):
    """Index a block of items and return a function that merges its hits with earlier ones."""
    sc = docs.sparkSession.sparkContext
    vocabulary, windows = _item_windows(_tokenize(items["text"]), rule)
    widths = {rule.width(n_words) for n_words in windows}
    shingle_index = KeyIndex(vocabulary)
    frequencies = _count_corpus_shingles(docs, shingle_index, len(vocabulary), widths)
    indexes = {
        n: _build_prefix_index(*group, frequencies, rule)
        for n, group in windows.items()
    }
    index_broadcast = sc.broadcast((indexes, items["item_id"].combine_chunks()))

    def match_texts(texts: pa.Array, earlier: pa.StructArray) -> list[pa.Array]:
        indexes_by_length, item_ids = index_broadcast.value
        words = _tokenize(texts)
        shingle_ids = _lookup_shingle_ids(words, shingle_index, widths)
        rows = words.rows
        spans = []
        pair_chunks = [np.empty(0, np.int64)]
        for n_words, index in indexes_by_length.items():
            for starts, window_ids in _find_window_matches(
                words, shingle_ids[rule.width(n_words)], n_words, index
            ):
                # Pad each text by one position so spans from adjacent texts are not merged.
                padded_starts = starts + rows[starts]
                spans.append(arrays.merge_spans(padded_starts, padded_starts + n_words))
                row, window = np.unique([rows[starts], window_ids], axis=1)
                offsets = index["item_offsets"][window]
                counts = index["item_counts"][window]
                item_indices = index["items"][concat_ranges(offsets, counts)]
                pair_chunks.append(
                    np.unique(np.repeat(row, counts) << 32 | item_indices)
                )
        pairs = np.unique(np.concatenate(pair_chunks))
        return [
            _accumulate_hits(
                words, earlier, spans, pairs >> 32, item_ids.take(pairs & 0xFFFFFFFF)
            )
        ]

    return match_texts


def _item_windows(words: WordSpans, rule: OverlapRule) -> tuple[np.ndarray, dict]:
    """Return the shingle vocabulary and, by window length, each window's item and shingle ids."""
    hashes = words.hashes()
    remaining = words.room()
    rows = words.rows
    lengths = np.minimum(words.counts, rule.window_words)[rows]
    shingles_by_length = {}
    for n_words in np.unique(lengths).tolist():
        width = rule.width(n_words)
        starts = np.flatnonzero((lengths == n_words) & (remaining >= n_words))
        is_valid = (lengths == n_words) & (remaining >= width)
        shingles_by_length[n_words] = (
            starts,
            shingle_hashes(hashes, remaining, width),
            is_valid,
        )
    all_shingles = [
        hashes[:0],
        *(shingles[is_valid] for _, shingles, is_valid in shingles_by_length.values()),
    ]
    vocabulary = np.unique(np.concatenate(all_shingles))
    windows = {}
    for n_words, (starts, shingles, _) in shingles_by_length.items():
        shingle_ids = np.searchsorted(vocabulary, shingles).astype(np.int32)
        sets = np.lib.stride_tricks.sliding_window_view(
            shingle_ids, n_words - rule.width(n_words) + 1
        )
        windows[n_words] = rows[starts], sets[starts]
    return vocabulary, windows


def _lookup_shingle_ids(
    words: WordSpans, shingle_index: KeyIndex, widths: set[int]
) -> dict[int, np.ndarray]:
    """Return, per width, the id of the benchmark shingle starting at each word, or -1 if none."""
    hashes, remaining = words.hashes(), words.room()
    return {
        width: np.where(
            remaining >= width,
            shingle_index.find(shingle_hashes(hashes, remaining, width)),
            -1,
        )
        for width in widths
    }


def _count_corpus_shingles(
    docs: DataFrame, shingle_index: KeyIndex, n_shingles: int, widths: set[int]
) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_shingles, np.int64)
        for batch in batches:
            for rows in chunks(batch["text"]):
                words = _tokenize(batch["text"][rows])
                for shingle_ids in _lookup_shingle_ids(
                    words, shingle_index, widths
                ).values():
                    np.add.at(counts, shingle_ids[shingle_ids >= 0], 1)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen, "n": counts[seen]})

    partial_counts = docs.select(as_string().alias("text")).mapInArrow(
        count_partition, "shingle long, n long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(n_shingles, np.int64)
    frequencies[np.asarray(totals["shingle"])] = totals["n"]
    return frequencies


def _build_prefix_index(
    items: np.ndarray, sets: np.ndarray, frequencies: np.ndarray, rule: OverlapRule
) -> dict:
    """Build an inverted index on the `max_misses + 1` rarest shingles of each distinct window."""
    sets, window_ids = np.unique(sets, axis=0, return_inverse=True)
    window_ids, items = np.unique([window_ids.ravel(), items], axis=1)
    max_misses = rule.may_miss(sets.shape[1])
    prefix_positions = np.argsort(frequencies[sets], axis=1, kind="stable")[
        :, : max_misses + 1
    ]
    tokens = np.take_along_axis(sets, prefix_positions, axis=1).ravel()
    order = np.argsort(tokens, kind="stable")
    item_counts = np.bincount(window_ids)
    return {
        "sets": sets,
        "may_miss": max_misses,
        "tokens": tokens[order],
        "windows": order // (max_misses + 1),
        "places": prefix_positions.ravel()[order],
        "items": items,
        "item_counts": item_counts,
        "item_offsets": arrays.lengths_to_offsets(item_counts),
    }


def _find_window_matches(
    words: WordSpans, shingle_ids: np.ndarray, n_words: int, index: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start positions and window ids for all matches of length `n_words`."""
    max_misses = index["may_miss"]
    sets = index["sets"]
    positions = np.flatnonzero(shingle_ids >= 0)
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    # Length filter: the document must be at least as long as the window.
    long_enough = words.counts[rows] >= n_words
    positions = positions[long_enough]
    rows = rows[long_enough]
    posting_starts = np.searchsorted(index["tokens"], shingle_ids[positions])
    posting_counts = (
        np.searchsorted(index["tokens"], shingle_ids[positions], "right")
        - posting_starts
    )
    batch_offsets = arrays.run_offsets(np.cumsum(posting_counts) // CANDIDATES_PER_STEP)
    for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
        postings = concat_ranges(posting_starts[batch], posting_counts[batch])
        row = np.repeat(rows[batch], posting_counts[batch])
        aligned = (
            np.repeat(positions[batch], posting_counts[batch])
            - index["places"][postings]
        )
        # Positional filter: limit the shingle's shift and keep the span inside the document.
        min_start = np.maximum(aligned - max_misses, words.offsets[row])
        max_start = np.minimum(aligned + max_misses, words.offsets[row + 1] - n_words)
        n_starts = np.maximum(max_start - min_start + 1, 0)
        starts = concat_ranges(min_start, n_starts)
        window_ids = np.repeat(index["windows"][postings], n_starts)

        expected = sets[window_ids]
        actual = shingle_ids[starts[:, None] + np.arange(sets.shape[1])]
        contained = expected == actual
        for shift in range(1, max_misses + 1):
            contained[:, shift:] |= expected[:, shift:] == actual[:, :-shift]
            contained[:, :-shift] |= expected[:, :-shift] == actual[:, shift:]
        verified = (~contained).sum(axis=1) <= max_misses
        yield starts[verified], window_ids[verified]


def _accumulate_hits(
    words: WordSpans,
    earlier: pa.StructArray,
    spans: list,
    item_rows: np.ndarray,
    items: pa.Array,
) -> pa.StructArray:
    """Merge each text's newly matched spans and items with those in `earlier`."""
    n_rows = len(earlier)
    padded_offsets = words.offsets + np.arange(n_rows + 1)
    prev_spans = earlier.field("spans")
    prev_offsets = np.repeat(padded_offsets[:-1], arrays.list_lengths(prev_spans))
    spans = [
        *spans,
        [
            np.asarray(bound) + prev_offsets
            for bound in pc.list_flatten(prev_spans).flatten()
        ],
    ]
    starts, stops = arrays.merge_spans(*map(np.concatenate, zip(*spans)))
    rows = np.searchsorted(padded_offsets, starts, "right") - 1

    prev_items = earlier.field("items")
    item_rows = np.append(
        item_rows, arrays.segment_ids(arrays.list_lengths(prev_items))
    )
    items = pa.concat_arrays([items, pc.list_flatten(prev_items).cast(items.type)])
    item_offsets = arrays.lengths_to_offsets(np.bincount(item_rows, minlength=n_rows))
    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(rows, stops - starts, n_rows).astype(np.int64),
        "spans": arrays.build_span_lists(
            rows,
            n_rows,
            start=starts - padded_offsets[rows],
            stop=stops - padded_offsets[rows],
        ),
        "items": arrays.to_list_array(
            item_offsets, items.take(np.argsort(item_rows, kind="stable"))
        ),
    }
    return pa.record_batch(fields).to_struct_array()
