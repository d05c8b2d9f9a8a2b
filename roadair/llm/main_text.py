"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative scores, based on how often each token type occurs in
the content of labelled pages. A single linear scan then finds the span with the highest total.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    size,
    split,
    struct,
    when,
)

from roadair.llm.frames import as_valid_utf8, as_string, with_computed
from roadair.llm.markup import (
    ARTICLE,
    CONTENT_ZONES,
    LINKS,
    PAGE,
    UNMARKED,
    Token,
    tokens,
    unmarked_blocks,
)
from roadair.llm.text import chunks

# Score per tag or word, keyed by (feature, zone). Both come from fixed vocabularies.
Weights = Mapping[tuple[str, str], float]

# Prior probability that a token is part of the main content.
ZONE_PRIORS = {ARTICLE: 0.95, UNMARKED: 0.8, LINKS: 0.8, PAGE: 0.3}
BOILERPLATE_PRIORS = {"tag": 0.3, "word": 0.01}


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Build training examples for `fit_weights` from pages with semantic content markup.

    A page qualifies if it has exactly one `article` element, or else exactly one `main` element.
    """
    html = as_string("html")

    def find_content_span(tag: str):
        open_tag = lit(rf"(?i)<{tag}(?:\s[^<>]*)?>")
        close_tag = lit(rf"(?i)</{tag}\s*>")
        open_parts = split(html, open_tag)
        close_parts = split(html, close_tag)
        start = length(html) - length(get(open_parts, 1))
        span = struct(start.alias("start"), length(get(close_parts, 0)).alias("stop"))
        return when((size(open_parts) == 2) & (size(close_parts) == 2), span)

    spans = array_compact(
        array(coalesce(find_content_span("article"), find_content_span("main")))
    )
    return pages.select(
        html.alias("html"), inline(spans).alias("content_start", "content_stop")
    )


def fit_weights(labelled_df: DataFrame) -> Weights:
    """Fit token weights on all `html` pages labelled with `content_start` and `content_stop`.

    Offsets are zero-based and count code points. A word scores `p` and a tag `log p`, where `p` is
    the smoothed fraction of that token type found inside the content. Rows with nulls are dropped.

    Each page is also counted as if it had no article markup and no named link blocks, which
    provides the weights for pages that lack such markup.
    """
    schema = "feature string, zone string, inside boolean, n long"
    pages = labelled_df.select(
        as_valid_utf8("html").alias("html"), "content_start", "content_stop"
    )
    grouped_counts = (
        pages.dropna().mapInArrow(_count_tokens, schema).groupBy("feature", "zone")
    )
    inside_count = F.sum(when(col("inside"), col("n")).otherwise(0))
    return {
        (feature, zone): _compute_feature_weight(feature, zone, n_inside, n_total)
        for feature, zone, n_inside, n_total in grouped_counts.agg(
            inside_count, F.sum("n")
        ).collect()
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from the full `html`.

    Blocks are output one per line in document order, with character references decoded and
    whitespace collapsed. Boilerplate inside the selected span, such as an advert between two
    paragraphs, is removed. Rows are processed independently, so duplicates get the same result.
    Null pages and pages without content produce an empty string. Ties go to the first span.
    """

    def extract_batch(html: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [_extract_page_text(page or "", weights) for page in html.to_pylist()]
            )
        ]

    return with_computed(pages, extract_batch, "text string", as_valid_utf8("html"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no sum is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, stop)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = stop, 0.0
    return best_span


def _compute_feature_weight(
    feature: str, zone: str, n_inside: int = 0, n_total: int = 0
) -> float:
    kind = "tag" if feature.startswith("<") else "word"
    probability = (n_inside + ZONE_PRIORS.get(zone, BOILERPLATE_PRIORS[kind])) / (
        n_total + 1
    )
    return math.log(probability) if kind == "tag" else probability


def _token_multiplicity(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str, bool]] = Counter()
    for batch in batches:
        for rows in chunks(batch["html"]):
            for html, start, stop in zip(*batch[rows].to_pydict().values()):
                for zone, block in unmarked_blocks(tokens(html)):
                    for token in block:
                        in_content = start <= token.offset < stop
                        n = _token_multiplicity(token)
                        counts[token.feature, token.zone, in_content] += n
                        if zone != token.zone and (
                            zone == LINKS or token.zone in CONTENT_ZONES
                        ):
                            counts[token.feature, zone, in_content] += n
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(columns, names=["feature", "zone", "inside", "n"])


def _extract_page_text(html: str, weights: Weights) -> str:
    page_tokens = tokens(html)
    scores = (
        _token_multiplicity(token)
        * (weights.get(token[:2]) or _compute_feature_weight(token.feature, token.zone))
        for token in page_tokens
    )
    return _render_text(page_tokens[find_max_subarray(scores)])


def _render_text(span_tokens: Sequence[Token]) -> str:
    blocks: list[list[str]] = [[]]
    for token in span_tokens:
        if token.ends_block:
            blocks.append([])
        elif token.text and token.zone in CONTENT_ZONES:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
