"""Vectorized word splitting and shingling of text batches, as offsets and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadair.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
)

# Tasks process about this much text at a time, so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 512

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(byte in member_set for byte in range(256))


# Byte classes for word characters. Both include every non-ASCII character.
NOT_SPACE = byte_class(byte for byte in range(256) if byte not in b" \t\n\v\f\r")
ALPHANUMERIC = byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)


def chunks(
    column: pa.Array | pa.ChunkedArray,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[slice]:
    """Split a text column into size-limited slices. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(column).fill_null(0)))
    start = 0
    while start < len(column):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def uint64_windows(raw: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, each followed by a line feed. Nulls are treated as empty."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = column.cast(pa.large_binary()).fill_null(empty)
        joined = pc.binary_join_element_wise(filled, empty, line_feed)
        offsets = lengths_to_offsets(np.asarray(pc.binary_length(joined)))
        return cls(
            joined.buffers()[2][: offsets[-1]].to_pybytes() if len(joined) else b"",
            offsets,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The raw bytes as a uint8 array."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each text, excluding its trailing line feed."""
        return np.diff(self.offsets) - 1

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.raw.lower(), self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return np.add.reduceat(
            self.mask(class_table), self.offsets[:-1], dtype=np.int64
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash the full contents of each byte span."""
        uint64_values = uint64_windows(self.raw)
        lengths = stops - starts
        hashes = mix64(uint64_values[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_spans] - 1) >> 3
        span_ids = np.repeat(long_spans, n_tail_blocks)
        tail_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_blocks)
        tails = (
            uint64_values[starts[span_ids] + tail_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - tail_offsets, 8)]
        )
        tails = mix64(tails + tail_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            tails, lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64))

    def words(self, class_table: bytes = NOT_SPACE) -> WordSpans:
        """Split into words: maximal runs of a `byte_class`, which must exclude the line feed."""
        bounds = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        starts = bounds[0::2].copy()
        stops = bounds[1::2].copy()
        return WordSpans(self, starts, stops, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in `texts`. The words of text `i` start at index `offsets[i]`."""

    texts: TextBatch
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word."""
        return self.texts.hashes(self.starts, self.stops)

    def room(self) -> np.ndarray:
        """For each word, return the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def shingle_hashes(
    word_hashes: np.ndarray, words_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the `width`-word shingle starting at each word, truncated to `words_remaining`."""
    hashes = word_hashes.copy()
    factors = mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    near_end = np.flatnonzero(words_remaining < width)
    for step in range(1, min(width, len(hashes))):
        term = np.roll(word_hashes, -step) * factors[step]
        term[near_end[words_remaining[near_end] <= step]] = 0
        hashes += term
    return mix64(hashes)
