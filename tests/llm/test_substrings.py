"""Tests for Burrows-Wheeler transform merging and substring deduplication against brute force."""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from roadair.llm import bwt
from roadair.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.rows import values


def brute_force_deduplicate(rows, width: int = 50) -> list[tuple]:
    """Return each row's ID, original byte length, removed span count and remaining bytes."""
    seen, results = set(), []
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, doc_rows in groupby(sorted_rows, lambda row: row[0]):
        doc_windows = set()
        for _, text in doc_rows:
            raw = (text or "").encode()
            windows = [raw[i : i + width] for i in range(len(raw) - width + 1)]
            removed_mask = np.zeros(len(raw), bool)
            for start in (i for i, window in enumerate(windows) if window in seen):
                removed_mask[start : start + width] = True
            n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
            results.append(
                (
                    doc_id,
                    len(raw),
                    n_spans,
                    np.frombuffer(raw, "u1")[~removed_mask].tobytes(),
                )
            )
            doc_windows.update(windows)
        seen |= doc_windows
    return results


def assert_matches_brute_force(docs, rows, width=50, **sizes):
    result_df = remove_duplicate_substrings(docs, width, **sizes)
    actual = values(result_df, "doc_id", "n_bytes", size("spans"), "kept")
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate(rows, width), key=repr
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=40), min_size=1, max_size=5),
    st.integers(1, 25),
)
def test_bwt_merge_matches_sorted_rotations(texts, depth):
    shards = [text.encode() for text in texts]
    merged = bwt.merge(
        [bwt.transform(np.frombuffer(raw, "u1"), depth) for raw in shards], depth
    )
    rotations = [
        (raw * (depth + 1))[i : i + depth] for raw in shards for i in range(len(raw))
    ]
    preceding_bytes = [raw[i - 1] for raw in shards for i in range(len(raw))]

    assert merged.positions.tolist() == sorted(
        range(len(rotations)), key=rotations.__getitem__
    )
    assert merged.symbols.tolist() == [preceding_bytes[i] for i in merged.positions]
    rotations.sort()
    assert merged.common.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:])),
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {"shard_bytes": 40_000, "documents_per_salt": 4}),
        (50, {"shard_bytes": 100_000, "block_bytes": 3000}),
        (7, {"shard_bytes": 100_000}),
    ],
    ids=["whole", "salted homes", "cut blocks", "short strings"],
)
def test_duplicates_edits_and_shared_substrings_match_brute_force(spark, width, sizes):
    original = generate_text("original", 150)
    boilerplate = generate_text("notice", 14)
    texts = [replace_random_words(original, n, n % 5) for n in range(40)]
    texts += [
        f"{generate_text(n, 30)} {boilerplate} {generate_text(-n, n % 4)}"
        for n in range(80)
    ]
    rows = [(n * 37 % 120 - 60, text) for n, text in enumerate(texts)]
    assert_matches_brute_force(
        table(spark, "doc_id long, text string", rows), rows, width, **sizes
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    shared_text = generate_text("shared", 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a" * 60),
        (21, EDGE_CASE_TEXTS[-1][1000:200_000]),
    ]
    rows += [
        (30, shared_text),
        (30, shared_text),
        (None, shared_text),
        (None, "b" * 99),
        (None, "b" * 99),
    ]
    docs = table(spark, "doc_id long, text string", rows)
    assert_matches_brute_force(
        docs.withColumns({"shard": lit("x"), "kept": lit(1)}), rows
    )


def test_substring_match_boundaries(spark):
    first = "".join(map(chr, range(33, 83)))
    second = "".join(map(chr, range(83, 127))) + "!!!!!"
    texts = [
        first,
        second + "é",
        first[:49],
        first[25:] + "\n" + second[:30],
        f"<{first}>",
        second + "è",
    ]
    assert values(
        remove_duplicate_substrings(documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate([*texts[:4], "<>", "\ufffd"]))


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 30), generate_text(2, 30)]]
)
def test_handles_input_without_duplicate_substrings(spark, texts):
    assert_matches_brute_force(documents(spark, texts), enumerate(texts))


def test_texts_are_shuffled_once(spark, tables, capsys):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{tables}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
