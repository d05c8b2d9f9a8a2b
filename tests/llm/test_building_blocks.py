"""Test the array and sampling helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadair.llm.arrays import KeyIndex, merge_spans
from roadair.llm.frames import bounded_sample
from roadair.llm.text import TextBatch, chunks, shingle_hashes
from tests.llm.corpus import table
from tests.rows import values

TEXTS = st.lists(st.none() | st.text("ab\x00é \n\u00a0", max_size=40), max_size=6)
KEYS = st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1) | st.just(2**64 - 1))


@settings(deadline=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_words_match(texts):
    expected = [(text or "").encode().split() for text in texts]
    actual = TextBatch.of(pa.array(["skipped", *texts])[1:]).words()
    assert actual.counts.tolist() == list(map(len, expected))
    shingles = [
        tuple(tokens[i : i + 3]) for tokens in expected for i in range(len(tokens))
    ]
    hashes = shingle_hashes(actual.hashes(), actual.room(), 3).tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_chunks_cover_all_rows_in_order(texts):
    slices = chunks(pa.array(texts, pa.string()), 20, 3)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


@settings(deadline=None)
@given(KEYS, KEYS)
def test_key_index_finds_only_indexed_keys(keys, extra_keys):
    keys, lookup_keys = sorted(set(keys)), keys + extra_keys
    positions = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(lookup_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merge_spans_preserves_coverage_without_overlap_or_adjacency(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    starts, stops = merge_spans(starts, starts + lengths)
    covered = {i for start, length in spans for i in range(start, start + length)}
    assert [i for span in zip(starts, stops) for i in range(*span)] == sorted(covered)
    assert (starts[1:] > stops[:-1]).all()


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    rows = [("big", str(n)) for n in range(3000)] + [("big", "copy")] * 3000
    df = table(spark, "label string, text string", [*rows, ("small", "a"), (None, "b")])
    sample = values(bounded_sample(df, "label", "text", 50))
    assert len(set(sample)) == len(sample) == 51 and ("small", "a") in sample
    assert values(bounded_sample(df.repartition(5), "label", "text", 50)) == sample
