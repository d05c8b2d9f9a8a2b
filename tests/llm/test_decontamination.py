"""Test benchmark overlap detection against a brute-force n-gram scan."""

import re

import pytest
from pyspark.sql.functions import lit

from roadair.llm import decontamination
from roadair.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from roadair.llm.frames import stored
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, words
from tests.rows import values

QUESTION = words("question", 40)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[20:])),
    (2, "Red fox"),
    (2, "Red fox"),
    (3, "zebra"),
    (4, "la " * 20),
    (5, "one two three four five"),
    (None, "no id here"),
    (6, "?!"),
    (7, None),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id long, text string", items)


def expected_overlap(text) -> tuple:
    def tokenize(text) -> list:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        width = min(len(item := tokenize(item)), 13)
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
    return (
        len(tokens),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 250], ids=["one block", "several"])
def test_overlaps_match_brute_force_scan(spark, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(QUESTION[:12]),
        " ".join(QUESTION[12:24]),
        ", ".join(QUESTION[5:36]).title(),
        " ".join(QUESTION[:6] + ["x"] + QUESTION[7:19]),
        " ".join(QUESTION[:13] + words("padding", 247)),
        " ".join(QUESTION[:13] + words("padding", 248)),
        "RED_fox zebra zebras red",
        "fox one two three four five; no id here",
        "five four three two one",
    ]
    docs = documents(spark, texts).withColumns(
        {"n_hit": lit("old"), "Contaminated": lit(3)}
    )
    actual = find_overlaps(docs.union(docs), benchmark(spark), block_bytes=block_bytes)
    expected = [(doc_id, *expected_overlap(text)) for doc_id, text in enumerate(texts)]
    columns = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert values(actual, *columns) == sorted(expected * 2)


def test_partial_containment_finds_edited_passages(spark):
    item = [f"q{n}" for n in range(13)]
    texts = [
        item[:6] + ["x"] + item[7:],
        item[:6] + ["x"] + item[6:],
        item[::-1],
        item[:8] + ["x"] * 9,
    ]
    docs = documents(spark, map(" ".join, texts))
    items = benchmark(spark, [(1, " ".join(item))])
    assert values(find_overlaps(docs, items), "n_hit") == [0] * 4
    partial_overlaps = find_overlaps(docs, items, OverlapRule(containment=0.7))
    assert values(partial_overlaps, "doc_id", "n_hit") == [
        (0, 13),
        (1, 14),
        (2, 0),
        (3, 0),
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [(None, "a clean text", 1), (2, None, 2), (3, "a zebra", 3)]
    docs = table(spark, "doc_id long, text string, contaminated int", rows)
    assert values(drop_contaminated(docs, benchmark(spark))) == rows[:2]
    assert values(drop_contaminated(docs, benchmark(spark, []))) == rows
    assert values(drop_contaminated(docs.limit(0), benchmark(spark))) == []


def test_multi_block_benchmark_materializes_hits_not_corpus(spark, monkeypatch):
    stored_dfs = []

    def spy_stored(df, purpose):
        stored_dfs.append(stored(df, purpose))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "stored", spy_stored)
    clean_texts = [f"clean text {n}" for n in range(100, 200)]
    docs = documents(spark, clean_texts + ["a zebra, a red fox, no id here"] * 50).drop(
        "doc_id"
    )
    assert (
        values(drop_contaminated(docs, benchmark(spark), block_bytes=250), "text")
        == clean_texts
    )
    assert max(hits.count() for hits in stored_dfs) == 1
