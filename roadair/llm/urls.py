"""URL filtering with allow/block rules, falling back to a gradient-boosted tree classifier.

The classifier uses only the URL string, so it can score a page before it is fetched.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from roadair.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    temp_column_name,
    stored,
    as_string,
)

# Hostname keywords that indicate gambling, pornography, drug sales, spam or advertising.
BLOCKED_KEYWORDS = frozenset(
    "ads adserver adult bet bets betting casino escort lottery payday pills poker porn spam torrent"
    " viagra warez xxx".split()
)

# Pseudo-count used to smooth each suffix's block rate towards the global block rate.
SUFFIX_SMOOTHING = 20

EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and the host suffix statistics it uses as features.

    If the training data has fewer than two classes, `trees` is None and every URL is scored as
    `blocked_share`.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    n_suffixes: int
    blocked_share: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to `/`, `?` or `#`; empty if none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path without the query string or fragment; empty if the URL has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. `block` wins ties."""
    candidates = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r.host)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        candidates.append(when(host_matches & path.startswith(rule.path), rule_struct))
    return coalesce(*candidates, lit(None).cast("struct<name:string,verdict:string>"))


def label_by_lists(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_keywords: Collection[str] = BLOCKED_KEYWORDS,
) -> DataFrame:
    """Generate weak labels (`url`, `blocked`) for `fit_url_model` when there are no manual labels.

    A matching rule takes precedence. Otherwise a URL is blocked only if its host contains a
    blocked keyword. Training on rules alone would teach the model to block every unmatched URL.
    """
    url = as_string("url")
    parsed = pages.select(
        url.alias("url"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    blocked_by_rule = match_rule(col("host"), col("path"), rules)["verdict"] == "block"
    keywords = lit(sorted(blocked_keywords)).cast("array<string>")
    blocked_by_keyword = arrays_overlap(split("host", "[^a-z]+"), keywords)
    return parsed.select(
        "url", coalesce(blocked_by_rule, blocked_by_keyword).alias("blocked")
    )


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits; 0 for an empty string."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, char)), length(text))
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)


def lexical_features(url: Column) -> dict[str, Column]:
    """Build the lexical feature columns for a URL, treating null as an empty string."""
    url = coalesce(url, lit(""))
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digits": count_matches(host, "[0-9]"),
        "host_hyphens": count_matches(host, "-"),
        "entropy": entropy(url),
        "parameters": count_matches(query, "[^&;]+"),
        "suffix_length": length(_host_suffix(url)),
        "extension_length": length(regexp_extract(path, r"\.([A-Za-z0-9]+)\z", 1)),
    }


def fit_url_model(
    labelled: DataFrame,
    examples_per_class: int = 100_000,
    n_trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Train the URL classifier on `url` and `blocked`, dropping rows where either is null.

    Suffix statistics are computed over all rows. The trees are fitted on at most
    `examples_per_class` distinct URLs per class, weighted to restore the class distribution.
    """
    examples = labelled.select(
        as_string("url").alias("url"), col("blocked").cast("boolean")
    )
    examples = stored(examples.dropna(), "url-examples")
    suffixes = stored(
        examples.groupBy(_host_suffix(col("url")).alias("suffix")).agg(
            count("*").alias("urls"), count_if("blocked").alias("blocked")
        ),
        "url-suffixes",
    )
    totals = suffixes.agg(count("*"), F.sum("urls"), F.sum("blocked"))
    n_suffixes, n_urls, n_blocked = totals.first()
    block_rate = n_blocked / n_urls if n_urls else 0.0
    untrained = UrlModel(None, suffixes, n_suffixes, block_rate)
    if block_rate in (0, 1):
        return untrained

    sample = stored(
        bounded_sample(examples, "blocked", "url", examples_per_class), "url-sample"
    )
    class_counts = dict(sample.groupBy("blocked").count().collect())
    sample_size = sum(class_counts.values())
    weight = when(col("blocked"), block_rate / class_counts[True]).otherwise(
        (1 - block_rate) / class_counts[False]
    )
    train_df = _with_features(sample, untrained, "features").withColumns(
        {"label": col("blocked").cast("double"), "weight": sample_size * weight}
    )
    train_df = stored(train_df, "url-features").coalesce(
        sample_size // EXAMPLES_PER_TASK + 1
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, weightCol="weight", seed=0
    )
    gbt_model = classifier.fit(train_df.sortWithinPartitions("url", "label"))
    return UrlModel(gbt_model, suffixes, n_suffixes, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the model's `block_score` and the `verdict`.

    Existing columns with those names are overwritten. If no rule matches, a URL is blocked when
    its score is at least `threshold`. The result depends only on the row's `url`, so duplicates
    get the same verdict. A URL that is null or has no `://` gets an empty host and path, and is
    classified by the model.
    """
    url = as_string("url")
    score_col = temp_column_name()
    if model.trees is None:
        scored = pages.withColumn(score_col, lit(model.blocked_share))
    else:
        features_col = temp_column_name()
        gbt_model = (
            model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(score_col)
        )
        gbt_model.setRawPredictionCol("").setPredictionCol("")
        scored = gbt_model.transform(_with_features(pages, model, features_col)).drop(
            features_col
        )
        scored = scored.withColumn(score_col, vector_to_array(col(score_col))[1])
    rule = match_rule(col("host"), col("path"), rules)
    model_verdict = when(col(score_col) >= threshold, "block").otherwise("allow")
    verdict_columns = {
        "rule": rule["name"],
        "block_score": col(score_col),
        "verdict": coalesce(rule["verdict"], model_verdict),
    }
    parsed = scored.withColumns({"host": extract_host(url), "path": extract_path(url)})
    return parsed.withColumns(verdict_columns).drop(score_col)


def _host_suffix(url: Column) -> Column:
    """Extract the host's last DNS label, without the port; empty if it exceeds 63 characters."""
    return regexp_extract(
        extract_host(url), r"(?:^|\.)([^.:]{1,63})\.?(?::[0-9]*)?\z", 1
    )


def _with_features(df: DataFrame, model: UrlModel, output_col: str) -> DataFrame:
    url = as_string("url")
    suffix_stats = col(output_col)
    suffixes = broadcast_if_small(
        model.suffixes.select(struct("*").alias(output_col)), model.n_suffixes
    )
    n_urls, n_blocked = (
        coalesce(suffix_stats[field], lit(0)) for field in ("urls", "blocked")
    )
    features = [
        *lexical_features(url).values(),
        log1p(n_urls),
        (n_blocked + SUFFIX_SMOOTHING * model.blocked_share)
        / (n_urls + SUFFIX_SMOOTHING),
    ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return df.join(
        suffixes, _host_suffix(url) == suffix_stats["suffix"], "left"
    ).withColumn(output_col, vector)
