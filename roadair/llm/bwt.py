"""Build Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics, 2014), with two extensions from Egidi and
Manzini (SPIRE 2017): the pass that first separates two adjacent rows gives their longest common
prefix (LCP), and intervals whose rows all come from one shard are skipped in later passes.
Rotations are sorted only to a given depth, since any that match that far count as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roadair.llm.arrays import run_start_mask, lengths_to_offsets, segment_ids
from roadair.llm.text import uint64_windows

# At this shard size, three ranks and a position fit into one 64-bit sort key.
SHARD_BYTES = 1 << 16


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT of a text, with one row per rotation in sorted order.

    `symbols` is the transform itself: the byte preceding each rotation. `positions` is the suffix
    array, and `common` is each row's LCP length with the previous row, capped at the sort depth.
    """

    symbols: np.ndarray
    positions: np.ndarray
    common: np.ndarray


def transform(text: np.ndarray, depth: int) -> BurrowsWheelerTransform:
    """Compute the BWT of 1 to `SHARD_BYTES` bytes, sorting rotations by prefix tripling."""
    size = len(text)
    wrapped = np.resize(text, size + depth + 8)
    windows = uint64_windows(wrapped.tobytes())
    sorted_depth = min(depth, 6)
    keys = windows[:size].byteswap() >> np.uint64(64 - 8 * sorted_depth)
    shift = np.uint64(16)
    indices = np.arange(size, dtype=np.uint64)
    while True:
        keys = np.sort(keys << shift | indices)
        positions = (keys & np.uint64(0xFFFF)).view(np.int64)
        is_run_start = run_start_mask(keys >> shift)
        if sorted_depth == depth:
            break
        ranks = np.empty(size, np.uint64)
        ranks[positions] = np.cumsum(is_run_start) - 1
        depth_step = min(2 * sorted_depth, depth - sorted_depth)
        keys = (ranks << shift | np.roll(ranks, -(depth_step // 2))) << shift
        keys |= np.roll(ranks, -depth_step)
        sorted_depth += depth_step

    lcp = np.full(size, depth, np.int32)
    lcp[0], rows, matched_bytes = 0, np.flatnonzero(is_run_start)[1:], 0
    while len(rows):
        diff = (
            windows[positions[rows] + matched_bytes]
            ^ windows[positions[rows - 1] + matched_bytes]
        )
        matched_bits = np.bitwise_count(~diff & (diff - np.uint64(1))).astype(np.int32)
        lcp[rows] = matched_bytes + (matched_bits >> 3)
        rows = rows[diff == 0]
        matched_bytes = matched_bytes + 8
    return BurrowsWheelerTransform(text[positions - 1], positions, lcp)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> BurrowsWheelerTransform:
    """Merge shard BWTs into one, with positions relative to the concatenated shards.

    The *interleave* maps each output slot to a shard row. Each pass scans it in order and stably
    buckets each row's predecessor by symbol, which extends the sorted depth by one. Suffixes are
    never compared directly.
    """
    sizes = np.array([len(shard.symbols) for shard in shards])
    offsets = lengths_to_offsets(sizes)
    shard_ids = segment_ids(sizes).astype(np.min_scalar_type(len(shards)))
    symbols = np.concatenate([shard.symbols for shard in shards])
    lf_mapping = np.empty(offsets[-1], np.int64)
    for offset, shard in zip(offsets, shards):
        symbol_order = np.argsort(shard.symbols, kind="stable")
        lf_mapping[offset + symbol_order] = np.arange(
            offset, offset + len(symbol_order)
        )

    interleave = np.arange(offsets[-1])
    lcp = np.full(offsets[-1], depth, np.int32)
    is_unresolved = np.ones(offsets[-1], bool)
    # Rows still being refined, their output slots, and a mask of interval starts.
    rows = interleave.copy()
    slots = interleave.copy()
    is_start = interleave == 0
    for sorted_depth in range(depth):
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(rows))
        is_multi_shard = (
            shard_ids[rows[starts]] != shard_ids[rows[starts + lengths - 1]]
        )
        interval_ids = np.cumsum(is_start, dtype=np.int32)
        predecessors = lf_mapping[rows]
        buckets = symbols[rows]
        # Pruning single-shard intervals costs about one pass, so defer it until enough rows qualify.
        if len(rows) < len(interleave) or 3 * lengths[~is_multi_shard].sum() > len(
            rows
        ):
            active = np.repeat(is_multi_shard, lengths)
            resolved = np.flatnonzero(~active)
            active = np.flatnonzero(active)
            interleave[slots[resolved]] = rows[resolved]
            is_unresolved[rows[resolved]] = False
            slots, is_start = slots[active], is_start[active]
            pending = np.flatnonzero(is_unresolved[predecessors])
            predecessors = predecessors[pending]
            buckets = buckets[pending]
            interval_ids = interval_ids[pending]
        order = np.argsort(buckets, kind="stable")
        rows = predecessors[order]
        is_refined_start = run_start_mask(buckets[order], interval_ids[order])
        lcp[slots[np.flatnonzero(is_refined_start > is_start)]] = sorted_depth
        is_start = is_refined_start
        if not len(rows):
            break
    interleave[slots] = rows

    is_same_shard = ~run_start_mask(shard_ids[interleave])
    shard_lcp = np.concatenate([shard.common for shard in shards])[interleave]
    lcp = np.where(is_same_shard, shard_lcp, lcp)
    lcp[0] = 0
    positions = np.concatenate(
        [offset + shard.positions for offset, shard in zip(offsets, shards)]
    )
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave], lcp)
