"""Exact substring deduplication across documents, using merged suffix arrays.

A *window* is the `min_bytes` bytes starting at some position in a document. Building one suffix
array for the whole corpus would need a shuffle per merge pass, so windows are first partitioned
such that identical ones land in the same task:

1. Identical windows share a *minimizer*, the minimum hash of their shorter substrings. A window
   whose minimizer occurs in no other document cannot be a duplicate. The rest are shuffled by
   their minimizer's partition key (`home`), with adjacent windows combined into one text
   *segment* (`piece`). Skewed keys are salted.
2. Each task computes Burrows-Wheeler transforms (BWT) of its segments in small shards and merges
   them. In each interval with a common prefix of `min_bytes`, all windows except those of the
   earliest document are duplicates.
3. If a key was salted or split across blocks, the first occurrence in each interval is compared
   with those from the key's other parts, so the result is unchanged.
4. The duplicate spans are joined back to their documents and removed.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from roadair.llm import arrays, bwt
from roadair.llm.arrays import (
    GOLDEN_GAMMA,
    collect_by_key,
    flat,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from roadair.llm.sharing import Shards, lookup_hashes, expand_duplicates
from roadair.llm.text import LOW_BYTE_MASKS, TextBatch, uint64_windows

# Maximum windows per segment, so that every segment fits in one BWT shard.
WINDOWS_PER_SEGMENT = bwt.SHARD_BYTES // 2

# Bytes of text covered by one partition key, and the document count above which a key is salted.
GROUP_BYTES = 2048
DOCUMENTS_PER_SALT = 512

_MAX_DOC_ID = np.iinfo(np.int64).max
_SEGMENTS_SCHEMA = (
    "home long, partial boolean, doc_id long, shard long, start long, piece binary"
)
_CANDIDATES_SCHEMA = (
    "bucket long, shards array<long>, starts array<long>, stops array<long>, doc_ids array<long>,"
    " windows array<binary>"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary, copies int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 1 << 20,
    documents_per_salt: int = DOCUMENTS_PER_SALT,
) -> DataFrame:
    """Remove every `min_bytes` substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, the UTF-8 length `n_bytes`, the removed byte `spans`
    (half-open and maximal), the remaining bytes as `kept`, and those bytes decoded as `text`, with
    partially removed characters replaced by U+FFFD. Other columns are ignored.

    Substrings are matched against the original input and never cross document boundaries. Null
    text is treated as empty. Rows with the same id are not deduplicated against each other, and
    null ids sort last. The remaining arguments only tune performance and do not affect the result:
    the bytes per document shard, the maximum bytes per merge, and the documents per salt of a
    skewed key.
    """
    if not 1 <= min_bytes <= WINDOWS_PER_SEGMENT:
        raise ValueError(f"min_bytes must be from 1 to {WINDOWS_PER_SEGMENT}")
    shards = Shards.of(docs, shard_bytes)
    n_buckets = shards.count

    def compute_fingerprints(rows: pa.Table) -> tuple[np.ndarray, ...]:
        texts = TextBatch.of(rows["text"])
        starts, _, minimizers = _minimizer_runs(texts, min_bytes)
        return minimizers, texts.rows_at(starts), starts // GROUP_BYTES

    def extract_shard_segments(rows: pa.Table, shared_hashes: pa.Table) -> pa.Table:
        return _extract_segments(rows, shared_hashes, min_bytes, documents_per_salt)

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, is_partial in _iter_blocks(batches, block_bytes):
            yield from _find_duplicate_candidates(
                block, is_partial, min_bytes, n_buckets
            ).to_batches()

    segments = shards.apply_with(
        shards.shared_fingerprints(compute_fingerprints),
        extract_shard_segments,
        _SEGMENTS_SCHEMA,
    )
    # Sort into a total order so that a retried task produces the same blocks.
    duplicate_spans = (
        segments.repartition("home")
        .sortWithinPartitions("home", "shard", "start")
        .mapInArrow(find_candidates, _CANDIDATES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            _resolve_candidates, "shard long, starts array<long>, stops array<long>"
        )
    )
    result = expand_duplicates(
        shards.apply_with(duplicate_spans, _remove_duplicate_spans, _RESULT_SCHEMA)
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _minimizer_runs(
    texts: TextBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and minimizer of each run of windows sharing a minimizer."""
    gram_bytes = min(min_bytes, max(8, min(32, 3 * min_bytes // 5)))
    n_grams = min_bytes - gram_bytes + 1
    part_offsets = sorted({*range(0, gram_bytes - 8, 8), max(gram_bytes - 8, 0)})
    factors = mix64(np.arange(1, len(part_offsets) + 1, dtype=np.uint64)) | np.uint64(1)
    n_windows = np.maximum(texts.lengths - min_bytes + 1, 0)
    mask_run_lengths = np.column_stack(
        [n_windows, texts.lengths + 1 - n_windows]
    ).ravel()
    invalid_start_mask = np.repeat(np.tile([False, True], len(texts)), mask_run_lengths)

    uint64_values = uint64_windows(texts.raw)
    scan_stop = len(texts.raw) - min_bytes
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for base in range(0, scan_stop, WINDOWS_PER_SEGMENT):
        size = min(WINDOWS_PER_SEGMENT, scan_stop - base)
        mixed = (
            uint64_values[base : base + size + min_bytes]
            & LOW_BYTE_MASKS[min(gram_bytes, 8)]
        ) * GOLDEN_GAMMA
        mixed ^= mixed >> np.uint64(32)
        min_hashes = sum(
            mixed[offset : offset + size + n_grams - 1] * factor
            for offset, factor in zip(part_offsets, factors)
        )
        covered = 1
        while covered < n_grams:
            step = min(covered, n_grams - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_invalid = invalid_start_mask[base : base + size]
        runs = run_offsets(min_hashes, is_invalid)
        valid = np.flatnonzero(~is_invalid[runs[:-1]])
        results.append(
            (
                base + runs[valid],
                runs[valid + 1] - runs[valid],
                mix64(min_hashes[runs[valid]]),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _slices(raw: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array(
        [raw[a:b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()
    )


def _extract_segments(
    rows: pa.Table, shared_hashes: pa.Table, min_bytes: int, documents_per_salt: int
) -> pa.Table:
    """Merge a shard's windows with shared minimizers into maximal segments per partition key."""
    texts = TextBatch.of(rows["text"])
    starts, n_windows, minimizers = _minimizer_runs(texts, min_bytes)
    keys, counts = lookup_hashes(shared_hashes, minimizers)
    starts, n_windows, keys, counts = (
        x[keys >= 0] for x in (starts, n_windows, keys, counts)
    )
    n_salts = np.uint64(1) << np.frexp((counts - 1) // documents_per_salt)[1].astype(
        np.uint64
    )
    skipped = starts - lengths_to_offsets(n_windows)[:-1]
    bounds = run_offsets(keys, n_salts, skipped, starts // WINDOWS_PER_SEGMENT)
    first, last = bounds[:-1], bounds[1:] - 1

    starts, stops = starts[first], starts[last] + n_windows[last] + min_bytes - 1
    row_ids = texts.rows_at(starts)
    n_salts = n_salts[first]
    shard = rows["shard"][0].as_py()
    salts = n_salts + mix64((shard << 32 | row_ids).view(np.uint64)) % n_salts
    columns = {
        "home": (mix64(keys[first].view(np.uint64)) + salts).view(np.int64),
        "partial": n_salts > 1,
        "doc_id": np.asarray(rows["doc_id"].fill_null(_MAX_DOC_ID))[row_ids],
        "shard": np.full(len(row_ids), shard),
        "start": starts,
        "piece": _slices(texts.raw, starts, stops),
    }
    return pa.table(columns)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield key-aligned blocks of segments, with a mask of those whose key is salted or split.

    A block ends after the partition key that brings it to a quarter of `max_bytes`. If that key
    would take it past `max_bytes`, the key is split across blocks.
    """
    buffered, split_keys = [], []
    for batch in chain(batches, [None]):
        buffered += [] if batch is None else [batch]
        if not buffered:
            return
        segments = pa.Table.from_batches(buffered).combine_chunks()
        keys, start = np.asarray(segments["home"]), 0
        offsets = lengths_to_offsets(np.asarray(pc.binary_length(segments["piece"])))
        while start < len(segments):
            target_stop, max_stop = np.searchsorted(
                offsets, offsets[start] + [max_bytes / 4, max_bytes]
            )
            if max_stop >= len(segments) and batch is not None:
                break
            last_key = keys[min(target_stop, len(segments)) - 1]
            stop = np.searchsorted(keys, last_key, "right")
            if stop > max_stop:
                stop = max_stop
                split_keys = [*split_keys[-1:], last_key]
            block = segments[start:stop]
            yield block, np.asarray(block["partial"]) | np.isin(
                keys[start:stop], split_keys
            )
            start = stop
        buffered = segments[start:].to_batches()


def _find_repeated_intervals(
    texts: TextBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's position and segment id in sorted order, and the interval offsets."""
    shard_bounds = [0]
    while shard_bounds[-1] < texts.offsets[-1]:
        shard_bounds.append(
            texts.offsets[texts.rows_at(shard_bounds[-1] + bwt.SHARD_BYTES)]
        )
    shards = [
        bwt.transform(shard, min_bytes)
        for shard in np.split(texts.data, shard_bounds[1:-1])
    ]
    merged = bwt.merge(shards, min_bytes)
    segment_ids = arrays.segment_ids(texts.lengths + 1)[merged.positions]
    windows = np.flatnonzero(
        merged.positions + min_bytes < texts.offsets[1:][segment_ids]
    )
    interval_ids = np.cumsum(merged.common < min_bytes)[windows]
    return merged.positions[windows], segment_ids[windows], run_offsets(interval_ids)


def _find_duplicate_candidates(
    block: pa.Table, is_partial: np.ndarray, min_bytes: int, n_buckets: int
) -> pa.Table:
    """Return confirmed duplicate spans, and unresolved windows along with their bytes."""
    texts = TextBatch.of(block["piece"])
    doc_ids, shards, starts = (
        np.asarray(block[name]) for name in ("doc_id", "shard", "start")
    )
    positions, segment_ids, intervals = _find_repeated_intervals(texts, min_bytes)
    window_doc_ids = doc_ids[segment_ids]
    is_duplicate = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, intervals[:-1]), np.diff(intervals)
    )

    span_starts, span_stops = arrays.merge_spans(
        positions[is_duplicate], positions[is_duplicate] + min_bytes
    )
    unresolved = positions[is_partial[segment_ids] & ~is_duplicate]
    windows = _slices(texts.raw, unresolved, unresolved + min_bytes)
    buckets = texts.hashes(unresolved, unresolved + min_bytes) % n_buckets

    n_confirmed = len(span_starts)
    span_starts = np.append(span_starts, unresolved)
    span_stops = np.append(span_stops, unresolved + min_bytes)
    segment_ids = texts.rows_at(span_starts)
    shift = (starts - texts.offsets[:-1])[segment_ids]
    return collect_by_key(
        "bucket",
        np.append(shards[segment_ids[:n_confirmed]], buckets.astype(np.int64)),
        shards=shards[segment_ids],
        starts=span_starts + shift,
        stops=span_stops + shift,
        doc_ids=doc_ids[segment_ids],
        windows=pa.concat_arrays([pa.nulls(n_confirmed, pa.binary()), windows]),
    )


def _resolve_candidates(claims: pa.Table) -> pa.Table:
    """Return the confirmed spans plus the unresolved windows that occur in an earlier document."""
    windows = pc.list_flatten(claims["windows"]).combine_chunks().dictionary_encode()
    window_ids = np.asarray(windows.indices.fill_null(-1))
    doc_ids = flat(claims["doc_ids"])
    min_doc_ids = np.full(len(windows.dictionary) + 1, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, window_ids, doc_ids)
    is_duplicate = (window_ids < 0) | (doc_ids > min_doc_ids[window_ids])
    shards, starts, stops = (
        flat(claims[name])[is_duplicate] for name in ("shards", "starts", "stops")
    )
    return collect_by_key("shard", shards, starts=starts, stops=stops)


def _remove_duplicate_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    texts = TextBatch.of(rows["text"])
    starts, stops = arrays.merge_spans(flat(repeats["starts"]), flat(repeats["stops"]))
    row_ids = texts.rows_at(starts)
    bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), texts.offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    keep_mask[texts.offsets[1:] - 1] = False
    n_kept = texts.lengths - np.bincount(row_ids, stops - starts, len(texts)).astype(
        np.int64
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(n_kept)),
        pa.py_buffer(texts.data[keep_mask]),
    ]
    base = texts.offsets[row_ids]
    columns = {
        "doc_id": rows["doc_id"],
        "n_bytes": texts.lengths,
        "spans": arrays.build_span_lists(
            row_ids, len(texts), start=starts - base, stop=stops - base
        ),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
            pa.binary()
        ),
        "copies": rows["copies"],
    }
    return pa.table(columns)
