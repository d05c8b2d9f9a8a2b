"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roadair.llm import near_duplicates
from roadair.llm.minhash import SimilarityConfig, sketch, spanning_links
from roadair.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.rows import values


def expected_duplicate_groups(texts) -> list[tuple]:
    """Return the expected rows from exact Jaccard similarity, using list indices as IDs."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b)):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def make_sequential_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 50_000, "block_weight": 8000}],
    ids=["whole", "blocks"],
)
def test_clusters_chains_and_threshold_pairs_match_brute_force(spark, sizes):
    original = generate_text("original", 120)
    variant = replace_random_words(original, "cousin", 6)
    texts = [replace_random_words(original, n, n % 8) for n in range(120)]
    texts += [replace_random_words(variant, n, 1) for n in range(30)]
    texts += [make_sequential_text(10 * n, 100) for n in range(20, 0, -1)]
    for pair in range(1, 21):
        texts += [
            make_sequential_text(1000 * pair, 100),
            make_sequential_text(1000 * pair, 74 + pair % 2),
        ]
    texts += [original.upper(), *(generate_text(n, 40) for n in range(20))]
    expected = expected_duplicate_groups(texts)
    assert 40 < sum(row[3] for row in expected) < len(texts) - 100
    assert values(near_duplicate_groups(documents(spark, texts), **sizes)) == expected


def test_pages_sharing_a_template_need_no_cross_block_comparisons(spark, monkeypatch):
    template = make_sequential_text(0, 96)
    texts = [
        f"{template} {make_sequential_text(1000 * n, 2 + n % 30)}"
        for n in range(1, 151)
    ]
    cross_block_counts = []
    original_fn = near_duplicates._seats_across_blocks

    def cross_block_spy(*args):
        assignments_df = original_fn(*args)
        cross_block_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(near_duplicates, "_seats_across_blocks", cross_block_spy)
    result_df = near_duplicate_groups(documents(spark, texts), block_weight=8000)
    assert values(result_df) == expected_duplicate_groups(texts)
    assert cross_block_counts == [0]


def test_handles_edge_case_texts_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b a",
        "É",
        "é",
        replace_random_words(EDGE_CASE_TEXTS[-1], 1, 900),
    ]
    docs = documents(spark, texts).withColumns({"digest": lit(1), "kept": lit("no")})
    assert values(near_duplicate_groups(docs)) == expected_duplicate_groups(texts)


def test_keeps_one_unchanged_row_per_group(spark):
    a, b, c = (generate_text(seed, 60) for seed in "abc")
    rows = [
        (1, a, 7),
        (1, a, 7),
        (2, replace_random_words(a, 0, 1), 8),
        (None, a, 9),
        (3, b, None),
        (4, None, 1),
    ]
    docs = table(
        spark,
        "doc_id long, text string, kept int",
        [*rows, (5, c, 2), (6, c, 3), (6, c, 3)],
    )
    assert values(drop_near_duplicates(docs)) == [
        (1, a, 7),
        (3, b, None),
        (4, None, 1),
        (5, c, 2),
    ]


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_empty_or_all_null_input_is_unchanged(spark, texts):
    assert values(drop_near_duplicates(documents(spark, texts)), "text") == texts


def test_minhash_matches_estimate_jaccard_similarity():
    texts = [
        make_sequential_text(1000 * pair, size)
        for pair in range(400)
        for size in (100, 75)
    ]
    signatures = sketch(pa.array(texts), SimilarityConfig())[1]
    matches = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.75 * 128, abs=1)
    assert matches.std() == pytest.approx(np.sqrt(128 * 0.75 * 0.25), rel=0.15)
    assert matches.min() > SimilarityConfig().least_matches


def test_group_of_n_documents_yields_n_minus_one_edges():
    texts = pa.array(
        [replace_random_words(generate_text("group", 300), n, 1) for n in range(200)]
    )
    indices = np.arange(len(texts))
    edges = spanning_links(
        *sketch(texts, SimilarityConfig()),
        indices,
        indices,
        indices,
        SimilarityConfig(),
    )
    assert len(list(edges)) == 199
