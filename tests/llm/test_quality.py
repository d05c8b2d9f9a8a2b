"""Tests for quality filtering.

Text counts and the Kneser-Ney model are compared with pure-Python reference implementations.
Perplexity bounds are checked on injected low-quality documents.
"""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from roadair.llm.copies import DuplicateGroups
from roadair.llm.kneser_ney import fit_ngram_model, with_surprisal
from roadair.llm.model_store import load_ngram_model, save_ngram_model
from roadair.llm.quality import evaluate_quality, with_text_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
    words,
)
from tests.rows import values

SCHEMA = "doc_id long, text string, lang string"
OTHER_SYLLABLES = ("ab", "ec", "id", "of")


def counts_of(text) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigram_counts = Counter(zip(tokens, tokens[1:], tokens[2:]))
    repeat_starts = (
        i for i in range(len(tokens)) if trigram_counts[tuple(tokens[i : i + 3])] > 1
    )
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def extract_ngrams(text, order: int) -> list[bytes]:
    padded = b"\xfe" * (order - 1) + re.sub("[0-9]", "0", text or "").encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def fit_reference_kneser_ney(texts, order: int):
    """Fit a reference model and return a function mapping an n-gram to P(last byte | context)."""
    raw_counts = Counter(
        ngram[i:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for i in range(order)
    )
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts_by_context = defaultdict(Counter)
    count_of_counts = Counter()
    for ngram, n in raw_counts.items():
        adjusted_count = (
            n if len(ngram) == order or ngram[0] == 0xFE else continuation_counts[ngram]
        )
        counts_by_context[ngram[:-1]][ngram[-1]] = adjusted_count
        count_of_counts[len(ngram), adjusted_count] += 1

    def discount(length: int, n: int) -> float:
        n = min(n, 3)
        t = [count_of_counts[length, k] for k in range(5)]
        d = (
            n - (n + 1) * t[1] / (t[1] + 2 * t[2]) * t[n + 1] / t[n]
            if t[n] and t[1]
            else 0
        )
        return d if 0 < d < n else n / 2

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        counts = counts_by_context[ngram[:-1]]
        lower_order_prob = probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discount_mass = sum(discount(len(ngram), n) for n in counts.values())
        n = counts[ngram[-1]]
        return (
            n - discount(len(ngram), n) + discount_mass * lower_order_prob
        ) / counts.total()

    return probability


def test_text_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\n \na b \na b",
        "a b c x a b c y a b",
        "c #1 <b>|é",
        "a b\na b",
    ]
    counts_df = with_text_counts(documents(spark, texts)).drop("text")
    assert values(counts_df) == [(n, *counts_of(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize("order", [2, 5])
def test_surprisal_matches_reference_with_and_without_broadcast(spark, order):
    train_texts = {
        "a": [generate_text(n, 60) + f" {n}" for n in range(25)] + ["", "k"],
        None: ["ab ec", None],
    }
    rows = [(0, text, lang) for lang, texts in train_texts.items() for text in texts]
    model = fit_ngram_model(table(spark, SCHEMA, rows).repartition(3), order)
    ref_models = {
        lang: fit_reference_kneser_ney(train_texts.get(lang, []), order)
        for lang in ("a", None, "unseen")
    }
    context = b" kal"[1 - order :]
    assert sum(
        ref_models["a"](context + bytes([b])) for b in range(256)
    ) == pytest.approx(1)

    texts = [
        None,
        "k",
        train_texts["a"][3],
        generate_text("new", 40),
        "😀 77 ab",
        "lo ka " * 400_000,
    ]
    rows = [(n, text, lang) for n, text in enumerate(texts) for lang in ref_models][:-2]
    expected = {
        (n, lang): -sum(
            count * math.log(ref_models[lang](ngram))
            for ngram, count in Counter(extract_ngrams(text, order)).items()
        )
        for n, text, lang in rows
    }
    docs = table(spark, SCHEMA, rows).withColumns(
        {"shard": lit("x"), "surprise": lit(1)}
    )
    for limits in ({}, {"broadcast_entries": 0, "shard_bytes": 1 << 20}):
        scored_df = with_surprisal(docs, model, **limits)
        assert sorted(scored_df.columns) == sorted(docs.columns)
        actual = {
            row[:2]: row[2] for row in values(scored_df, "doc_id", "lang", "surprise")
        }
        assert actual == pytest.approx(expected, rel=1e-5)


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    clean_rows = [(n, generate_text(n, 150), "a") for n in range(120)]
    clean_rows += [
        (None, generate_text(n, 150, OTHER_SYLLABLES), None) for n in range(120)
    ]
    # Deliberately corrupted texts: garbled, padded and wrong-language. Only the padded one is used
    # in training, since the other two have so few syllables that the model would memorize them.
    corrupted_rows = [
        (-1, " ".join(word[::-1] for word in words("garbled", 150)), "a"),
        (-2, " on ".join(f"{word} ka" for word in words("padded", 60)), "a"),
        (-3, generate_text("foreign", 150), None),
    ]
    edge_case_rows = [(-4, text, "lone") for text in EDGE_CASE_TEXTS[:-1]]
    docs = table(
        spark, SCHEMA, [*clean_rows, clean_rows[0], *corrupted_rows, *edge_case_rows]
    ).withColumn("kept", lit("?"))
    model = fit_ngram_model(docs.filter("doc_id IS NULL OR doc_id NOT IN (-1, -3)"))
    results = evaluate_quality(docs, model).collect()

    by_id = {row.doc_id: row for row in results}
    assert [
        by_id[n] for n in (-1, -2, -3) if by_id[n].base_failed or by_id[n].kept
    ] == []
    assert sum(row.kept for row in results) == len(clean_rows) + 1
    assert (
        by_id[-1].perplexity > by_id[-1].highest
        and by_id[-2].perplexity < by_id[-2].lowest
    )
    assert all(
        row.base_failed and row.lowest is None for row in results if row.doc_id == -4
    )


@pytest.mark.parametrize("n_edits", [0, 2])
def test_duplicates_do_not_shift_perplexity_or_bounds(spark, n_edits):
    def fit_and_evaluate(rows) -> list:
        docs = table(spark, SCHEMA, rows)
        return evaluate_quality(docs, fit_ngram_model(docs)).orderBy("doc_id").collect()

    clean_rows = [(n, generate_text(n, 150), "a") for n in range(119)]
    # Synthetic text, deliberately padded with filler words.
    padded_row = (-1, " on ".join(f"{word} ka" for word in words("padded", 60)), "a")
    duplicates = [
        (1000 + n, replace_random_words(clean_rows[0][1], n, n_edits), "a")
        for n in range(60)
    ]
    baseline = fit_and_evaluate([padded_row, *clean_rows])
    with_duplicates = fit_and_evaluate([padded_row, *clean_rows, *duplicates])

    assert [row.kept for row in with_duplicates] == [False] + [True] * (
        len(clean_rows) + len(duplicates)
    )
    for column in ("perplexity", "lowest", "highest"):
        expected = pytest.approx(
            [row[column] for row in baseline], rel=0.05 if n_edits else 1e-6
        )
        assert [row[column] for row in with_duplicates[: len(baseline)]] == expected


def test_keeps_one_row_per_duplicate_group_and_language(spark):
    text = generate_text("copied", 150)
    passage = generate_text("passage", 60)
    distinct_rows = [(f"{passage} {generate_text(n, 60)}", "a") for n in range(30)]
    distinct_rows += [(text, "b"), (text, None), ("", "a"), ("x", "a")]
    near_duplicates = [(replace_random_words(text, n, 2), "a") for n in range(30)]
    docs = table(
        spark,
        "text string, lang string",
        [*distinct_rows, *distinct_rows[20:], (None, "a"), *near_duplicates],
    )
    row_counts = Counter(
        map(tuple, DuplicateGroups.of(docs).one_of_each(docs).collect())
    )
    assert [row_counts.pop(row, 0) for row in distinct_rows] == [1] * len(distinct_rows)
    assert row_counts.total() == 1 and set(row_counts) < set(near_duplicates)


def test_handles_empty_input(spark):
    docs = table(spark, SCHEMA, [])
    assert evaluate_quality(docs, fit_ngram_model(docs)).collect() == []


def test_reloaded_model_produces_identical_scores(spark, tmp_path):
    docs = table(spark, SCHEMA, [(n, generate_text(n, 30), "a") for n in range(5)])
    model = fit_ngram_model(docs, order=2)
    save_ngram_model(spark, model, str(tmp_path))
    loaded_model = load_ngram_model(spark, str(tmp_path))
    assert values(with_surprisal(docs, loaded_model)) == values(
        with_surprisal(docs, model)
    )
