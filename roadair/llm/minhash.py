"""Shingling, MinHash signatures, and an inverted-index similarity join within a single tile."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadair.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from roadair.llm.text import TextBatch, chunks, shingle_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. Each text becomes a set
    of shingles of `shingle_words` words; a shorter text yields a single shingle. Two texts are
    near-duplicates if their Jaccard similarity is at least `percent` percent. Candidate pairs come
    from comparing MinHash signatures of length `coordinates`. A pair exactly at the threshold is
    missed with probability at most `miss_chance`, and more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.least_matches
        ):
            raise ValueError(
                "need a word, a percentage above 0, and coordinates enough for it"
            )

    @property
    def least_matches(self) -> int:
        """Minimum number of matching signature positions for a pair to be verified exactly."""
        p = self.percent / 100
        n = self.coordinates
        cdf = 0.0
        for matches in range(n):
            cdf += math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            if cdf > self.miss_chance:
                return matches
        return n

    @property
    def prefix(self) -> int:
        """Prefix filter length: this many positions always include a match with every candidate."""
        return self.coordinates - self.least_matches + 1

    def reached(self, overlap, size, other_size):
        """Return whether sets of these sizes sharing `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def shingle_sets(
    column: pa.Array | pa.ChunkedArray, config: SimilarityConfig
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TextBatch.of(column).lower().words()
    shingles = shingle_hashes(words.hashes(), words.room(), config.shingle_words)
    sizes = np.maximum(words.counts - config.shingle_words + 1, words.counts > 0)
    spans = zip(words.offsets.tolist(), sizes.tolist())
    sorted_shingles = (np.sort(shingles[start : start + size]) for start, size in spans)
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def sketch(
    column: pa.Array | pa.ChunkedArray, config: SimilarityConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the `shingle_sets` and MinHash signatures of the texts.

    A signature has one *token* per position: a hash of the position and its minimum hash value.
    An empty set has an all-zero signature.
    """
    seeds = np.arange(1, config.coordinates + 1, dtype=np.uint64)
    multipliers = (mix64(seeds * GOLDEN_GAMMA) | np.uint64(1))[:, None]
    sets = []
    signatures = np.zeros((len(column), len(seeds)), np.uint64)
    for rows in chunks(column, 1 << 18):
        sets += shingle_sets(column[rows], config)
        shingles, offsets = np.concatenate(sets[rows]), lengths_to_offsets(
            list(map(len, sets[rows]))
        )
        if len(nonempty := np.flatnonzero(np.diff(offsets))):
            batch_size = (1 << 15) // len(shingles) + 1
            min_hashes = [
                np.minimum.reduceat(
                    shingles * multipliers[i : i + batch_size], offsets[nonempty], 1
                )
                for i in range(0, len(multipliers), batch_size)
            ]
            signatures[rows.start + nonempty] = mix64(
                np.concatenate(min_hashes).T + seeds * GOLDEN_GAMMA
            )
    return sets, signatures


def spanning_links(
    sets: Sequence[np.ndarray],
    signatures: np.ndarray,
    components: np.ndarray,
    probe_rows: np.ndarray,
    indexed_rows: np.ndarray,
    config: SimilarityConfig,
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the near-duplicate edges between `probe_rows` and `indexed_rows`.

    Builds an inverted index on the signature tokens of `indexed_rows`. Each probe merges only its
    shortest posting lists (the prefix) and counts collisions. Long lists are skipped; candidate
    counts are completed by comparing those positions directly (Li, Lu and Lu, ICDE 2008). Pairs
    that reach the match threshold are verified on their full shingle sets. Rows already connected
    through `components` or an earlier edge are skipped, so a near-duplicate cluster needs few
    comparisons. Rows with too many unique shingles, such as templated pages, are also pruned.
    """
    min_matches = config.least_matches
    prefix_length = config.prefix
    tokens = np.unique(signatures, return_inverse=True)[1].reshape(signatures.shape)
    indexed_tokens = tokens[indexed_rows].ravel()
    postings = indexed_rows[
        np.argsort(indexed_tokens, kind="stable") // tokens.shape[1]
    ]
    posting_sizes = np.bincount(indexed_tokens, minlength=tokens.max() + 1)
    posting_offsets = lengths_to_offsets(posting_sizes)
    sizes = np.array([len(shingles) for shingles in sets])
    components = components.copy()
    max_overlaps = _max_overlap_sizes(sets, sizes)
    is_pending = np.isin(np.arange(len(sets)), indexed_rows)

    for probe in probe_rows.tolist():
        is_pending[probe] = False
        can_match = config.reached(
            np.minimum(max_overlaps, max_overlaps[probe]), sizes[probe], sizes
        )
        is_eligible = is_pending & can_match & (components != components[probe])
        if not is_eligible.any():
            continue
        probe_tokens = tokens[probe]
        size_order = np.argsort(posting_sizes[probe_tokens], kind="stable")
        prefix_tokens = probe_tokens[size_order[:prefix_length]]
        suffix_idx = size_order[prefix_length:]
        prefix_postings = postings[
            concat_ranges(posting_offsets[prefix_tokens], posting_sizes[prefix_tokens])
        ]
        collisions = np.bincount(prefix_postings, minlength=len(sets))
        hits = np.flatnonzero(is_eligible & (collisions > 0))
        match_counts = collisions[hits] + (
            tokens[hits][:, suffix_idx] == probe_tokens[suffix_idx]
        ).sum(axis=1)
        candidates = hits[match_counts >= min_matches]
        if not len(candidates):
            continue

        candidate_shingles = np.concatenate([sets[row] for row in candidates.tolist()])
        is_shared = (
            sets[probe].take(
                np.searchsorted(sets[probe], candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        duplicates = candidates[
            config.reached(overlaps, sizes[probe], sizes[candidates])
        ]
        duplicates = duplicates[np.argsort(components[duplicates], kind="stable")]
        duplicates = duplicates[run_offsets(components[duplicates])[:-1]]
        components[np.isin(components, components[duplicates])] = components[probe]
        yield from ((probe, row) for row in duplicates.tolist())


def _max_overlap_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return an upper bound on each set's overlap with any other set.

    With only a few sets, counting shared shingles is not worth the cost, so `sizes` is returned.
    """
    if len(sets) <= 8:
        return sizes
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return segment_sums(counts[shingle_ids] > 1, lengths_to_offsets(sizes))
