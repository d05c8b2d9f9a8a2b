"""Tests for URL rules, lexical features and the tree classifier. All hosts are synthetic."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from roadair.llm import model_store, urls
from roadair.llm.queries import URL_RULES
from tests.llm.corpus import table, words
from tests.rows import values


def make_labelled_urls(spark, seeds):
    """Build three URLs per seed: allowed, blocked tracking link, and blocked by suffix only."""
    rows = []
    for seed in seeds:
        host, page = words(seed, 2)
        token = random.Random(seed).randbytes(3 + seed % 6).hex()
        rows.append((f"https://{host}.example/{page}/{seed}", False))
        rows.append((f"https://{host}.example/{token}?a={seed}&b=1", True))
        rows.append((f"https://{host}.invalid/{page}/{seed}", True))
    return table(spark, "url string, blocked boolean", rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = table(
        spark, "url string, blocked boolean", [(None, True), ("a://b", None)]
    )
    return urls.fit_url_model(
        make_labelled_urls(spark, range(150)).union(invalid_df), 100, n_trees=5
    )


def test_classifies_held_out_urls_by_lexical_features_and_suffix(spark, model):
    predictions = urls.classify_urls(
        make_labelled_urls(spark, range(200, 300)), model
    ).toPandas()
    assert ((predictions.verdict == "block") == predictions.blocked).mean() > 0.98


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "http://WWW.Example.com/en/a?b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.example.com/en/#x": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
        "http://É.com?/a": ("É.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        f"http://{'a.' * 50_000}org/": ("a." * 50_000 + "org", "/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    conflicting_cols = dict.fromkeys(
        ("host", "verdict", "features", "prediction", "probability"), lit(1)
    )
    pages_df = table(spark, "url string", [*zip(cases)] * 2).withColumns(
        conflicting_cols
    )
    predictions = urls.classify_urls(pages_df, model, URL_RULES).collect()
    assert len(predictions) == 2 * len(cases)
    for row in predictions:
        model_verdict = "block" if row.block_score >= 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            *cases[row.url],
            model_verdict,
        )[:4]
        assert row.features == row.prediction == 1


def test_lexical_features_match_hand_computed_values(spark):
    url = "http://a-1.bc.org/x/yy.html?p=1&q#z"
    features = urls.lexical_features(lit(url))
    actual = (
        spark.range(1)
        .select(*(column.alias(name) for name, column in features.items()))
        .first()
    )
    probabilities = [url.count(character) / len(url) for character in set(url)]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    assert list(actual) == pytest.approx(
        [35, 10, 10, 5, 3, 2, 2 / 35, 1, 1, entropy, 2, 3, 4]
    )


def test_labels_use_matching_rule_then_fall_back_to_host_keywords(spark):
    expected = {
        "x://casino.com/": False,
        "x://my-casino.org/": True,
        "x://roads.org/ads": False,
    }
    pages_df = table(spark, "url string", zip(expected))
    assert dict(values(urls.label_by_lists(pages_df, URL_RULES))) == expected


@pytest.mark.parametrize(
    ("condition", "verdict"), [("false", "allow"), ("blocked", "block")]
)
def test_fewer_than_two_classes_gives_constant_verdict(spark, condition, verdict):
    pages_df = make_labelled_urls(spark, [1])
    model = urls.fit_url_model(pages_df.where(condition))
    assert values(urls.classify_urls(pages_df, model), "verdict") == [verdict] * 3


def test_empty_input_returns_no_rows(spark, model):
    assert (
        urls.classify_urls(table(spark, "url string", []), model, URL_RULES).collect()
        == []
    )


def test_save_and_load_preserves_predictions_with_or_without_trees(
    spark, model, tmp_path
):
    pages_df = make_labelled_urls(spark, range(200, 210))
    for name, fitted in {"trees": model, "none": replace(model, trees=None)}.items():
        model_store.save_url_model(spark, fitted, str(tmp_path / name))
        loaded = model_store.load_url_model(spark, str(tmp_path / name))
        assert values(urls.classify_urls(pages_df, loaded)) == values(
            urls.classify_urls(pages_df, fitted)
        )
