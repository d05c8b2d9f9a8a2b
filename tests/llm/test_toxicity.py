"""Tests for CRF marginals against brute force and for toxicity tagging on held-out texts.

The insults are made-up words.
"""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from roadair.llm import crf, model_store, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, words
from tests.rows import values

INSULTS = ("gruxhead", "vexbrain", "flurgface")


def text_of(n: int) -> str:
    """Generate a text, injecting three insults (two adjacent) when n is a multiple of 4."""
    tokens = words(n, 40 + n % 50)
    if n % 4 == 0:
        tokens[n % 15], tokens[n % 15 + 1], tokens[30] = np.roll(INSULTS, n)
    return " ".join(tokens)


def fit_model(docs, labels, **sample_kwargs):
    sample = toxicity.labelled_sample(
        docs,
        table(docs.sparkSession, "doc_id long, toxic int", labels),
        **sample_kwargs,
    )
    return toxicity.fit_toxicity_model(toxicity.label_tokens(sample))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(text_of, range(600)), None, ""])
    labels = [(n, int(n % 4 == 0)) for n in range(602)] + [(None, 1), (1, None), (0, 0)]
    return fit_model(docs.union(docs.limit(9)), labels, bytes_per_class=120_000)


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    emissions, couplings = rng.normal(0, 2, (2, 7))
    couplings[0] = 0
    tags = np.array(list(product((0, 1), repeat=7)))
    pairs = tags * np.roll(tags, 1, axis=1)
    probs = np.exp(tags @ emissions + pairs @ couplings)
    probs /= probs.sum()

    unary, pairwise = crf.marginals(np.tile(emissions, 600), np.tile(couplings, 600))
    assert unary.reshape(-1, 7) == pytest.approx(np.tile(probs @ tags, (600, 1)))
    assert pairwise.reshape(-1, 7)[:, 1:] == pytest.approx(
        np.tile(probs @ pairs, (600, 1))[:, 1:]
    )


def test_marginals_are_numerically_stable_for_extreme_scores():
    emissions = np.random.default_rng(2).choice([-1e4, 1e4], 100_000)
    unary, _ = crf.marginals(emissions, np.full(len(emissions), 5.0))
    assert np.allclose(unary, emissions > 0)


def test_scores_held_out_texts_and_locates_toxic_spans(spark, model):
    tagged_rows = toxicity.tag_toxicity(
        documents(spark, map(text_of, range(1000, 1200))), model
    ).collect()
    assert model.coupling > 0
    for row in tagged_rows:
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        span_tokens = [
            row.text[span.start : span.stop].split() for span in row.toxic_spans
        ]
        assert list(map(len, span_tokens)) == ([2, 1] if row.doc_id % 4 == 0 else [])
        assert set(sum(span_tokens, [])) <= set(INSULTS)


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    long_toxic_text = f"İ😀 {EDGE_CASE_TEXTS[-1]} Gruxhead, VEXBRAIN!"
    docs = documents(
        spark, [long_toxic_text, long_toxic_text, *EDGE_CASE_TEXTS]
    ).withColumn("score", lit("own"))
    first, second, *non_toxic_rows = (
        toxicity.tag_toxicity(docs, model).orderBy("doc_id").collect()
    )
    assert [long_toxic_text[span.start : span.stop] for span in first.toxic_spans] == [
        "Gruxhead, VEXBRAIN"
    ]
    assert first[1:] == second[1:]
    assert all(0 <= row.score < 0.5 and row.toxic_spans == [] for row in non_toxic_rows)
    assert toxicity.tag_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = documents(spark, ["gruxhead", None])
    assert (
        max(values(toxicity.tag_toxicity(docs, fit_model(docs, labels)), "score")) < 0.5
    )


def test_reloaded_model_produces_identical_tags(spark, model, tmp_path):
    model_store.save_toxicity_model(spark, model, str(tmp_path))
    loaded_model = model_store.load_toxicity_model(spark, str(tmp_path))
    docs = documents(spark, map(text_of, range(1000, 1020)))
    assert values(toxicity.tag_toxicity(docs, loaded_model)) == values(
        toxicity.tag_toxicity(docs, model)
    )
