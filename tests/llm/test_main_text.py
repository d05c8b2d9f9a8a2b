"""Tests for main-text extraction on synthetic pages, including deliberately malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from roadair.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
)
from roadair.llm.model_store import load_page_weights, save_page_weights
from tests.llm.corpus import generate_text, table
from tests.rows import values


def page(seed: int, wrapper: str = "article") -> tuple[str, str]:
    """Return an HTML page with assorted boilerplate and its expected main text."""
    title, first, link, second = (
        generate_text((seed, part), size) for part, size in enumerate((4, 40, 2, 25))
    )
    html = f"""<!DOCTYPE html><html><head><title>{title}</title><style>p {{}}</style></head>
        <body class="has-sidebar"><div id="cookie-bar">{generate_text(seed, 30)}</div>
        <header><h1>Site</h1><ul><li><a href="/?a>b">Home</a><li><a href="/">News</a></ul></header>
        <{wrapper}><h1>{title}</h1><p>{first}  <a href=/>{link}</a>
        <script>if (a < b) write("</p>")</script><div class="ad">{generate_text(-seed, 9)}</div>
        <p>{second} &amp;<!-- <p>old</p> --> m<b>or</b>e&#33;</p></{wrapper}>
        <section class="comments"><p>{generate_text(seed + 1, 90)}</p></section>
        <aside>{generate_text(seed + 2, 20)}</aside><form>Search <input></form><footer>Ours</footer>
        <div>Made with care</div></body></html>"""
    return html, f"{title}\n{first} {link}\n{second} & more!"


def pages(spark, htmls):
    return table(spark, "page_id long, html string", enumerate(htmls))


@pytest.fixture(scope="module")
def weights(spark):
    return fit_weights(
        label_by_markup(pages(spark, [None, "<p>x", *(page(n)[0] for n in range(50))]))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-9, 9), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight < 0) == feature.startswith("<")
        for (feature, _), weight in weights.items()
    )
    assert weights["word", "article"] > 100 * weights["word", "comments"]
    assert weights["<footer>", "footer"] < 100 * weights["<p>", "article"]


def test_extracts_main_text_from_held_out_pages(spark, weights):
    htmls, texts = zip(*(page(n, ("article", "main")[n % 2]) for n in range(100, 120)))
    result_df = extract_main_text(pages(spark, htmls), weights)
    assert values(result_df, "page_id", "text") == list(enumerate(texts))


def test_learns_template_without_semantic_tags_from_manual_labels(spark):
    htmls, texts = zip(*(page(n, "center") for n in range(40)))
    rows = [
        (html, html.index("<center>"), html.index("</center>")) for html in htmls[10:]
    ]
    weights = fit_weights(
        table(spark, "html string, content_start int, content_stop int", rows)
    )
    result_df = extract_main_text(pages(spark, htmls[:10]), weights)
    assert values(result_df, "page_id", "text") == list(enumerate(texts[:10]))


def test_weights_generalize_to_pages_without_semantic_tags(spark, weights):
    htmls, texts = zip(*(page(n, "div") for n in range(10)))
    result_df = extract_main_text(pages(spark, htmls), weights)
    assert values(result_df, "page_id", "text") == list(enumerate(texts))


def test_learns_to_drop_unmarked_menus_from_semantic_markup(spark):
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/>{generate_text(n, 2)}</a></li>" for n in range(6))
        + "</ul>"
    )
    train_htmls = [
        f"<nav>{menu}</nav><article><p>{generate_text(n, 60)}</p></article>"
        for n in range(50)
    ]
    weights = fit_weights(label_by_markup(pages(spark, train_htmls)))
    title = generate_text("title", 3)
    link = generate_text("link", 2)
    text = generate_text("text", 60)
    content = f"<h1><a href=/>{title}</a></h1><p>See <a href=/>{link}</a> {text}<ul><li>a b</ul>"
    htmls = [
        f"{menu}<div>{content}</div>{menu}",
        f"<p><a>{link}</a> | <a>{link}</a></p>{content}",
    ]
    assert (
        extract_texts(spark, weights, htmls) == [f"{title}\nSee {link} {text}\na b"] * 2
    )
    assert weights["word", "unmarked"] > 0.99 and weights["<p>", "unmarked"] > -0.01


def test_handles_edge_case_html_and_column_name_collisions(spark, weights):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("1 < 2 &lt;p&gt; &amp", "1 < 2 <p> &"),
        ("<ARTICLE>a\n\tb<BR/>c</i></div><p class='cut", "a b\nc"),
        ("<article>a<script>never closed<p>b", "a"),
        ("<article>a&#" + "9" * 5000 + ";", "a\ufffd"),
        ("<article>" + "<b>" * 50_000 + "deep" + "<a x='<!--" * 20_000, "deep"),
        *[(f"<article><p>{long_text}", long_text)] * 2,
    ]
    htmls, texts = zip(*cases)
    result_df = extract_main_text(
        pages(spark, htmls).withColumn("text", lit(1)), weights
    )
    assert values(result_df, "page_id", "text") == list(enumerate(texts))


def test_handles_empty_training_set_and_empty_input(spark):
    weights = fit_weights(label_by_markup(pages(spark, [])))
    html, text = page(1)
    assert values(extract_main_text(pages(spark, [html]), weights), "text") == [text]
    assert extract_main_text(pages(spark, []), weights).collect() == []


def extract_texts(spark, weights, htmls) -> list[str]:
    result_df = extract_main_text(pages(spark, htmls), weights)
    return [text for _, text in values(result_df, "page_id", "text")]


def test_boilerplate_ends_at_implied_end_tags(spark, weights):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    fragments = [
        '<p class="ad"><b>Buy now<p>{}',
        '<p class="ad">Buy now<div>{}</div>',
        '<ul><li class="share"><p>Tell a friend<li>{}</ul>',
        '<ul><li class="share"><ul><li>Tell<li>a friend</ul><li>{}</ul>',
        '<table><tr><td class="promo">Buy now<tr><td>{}</table>',
    ]
    htmls = [
        f"<article><p>{first}{fragment.format(second)}</article>"
        for fragment in fragments
    ]
    assert extract_texts(spark, weights, htmls) == [f"{first}\n{second}"] * len(htmls)


def test_detects_boilerplate_attributes_without_false_positives(spark, weights):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    boilerplate_attrs = [
        "hidden",
        'style="DISPLAY: none"',
        "id=cookieBar",
        'class="readerComments2"',
    ]
    content_attrs = [
        'title="a hidden gem"',
        "data-hidden",
        'class="css-1ad3f"',
        'class="hasSidebar"',
    ]
    htmls = [
        f"<article><p>{first}<div {attributes}>middle</div><p>{second}</article>"
        for attributes in boilerplate_attrs + content_attrs
    ]
    expected = [f"{first}\n{second}"] * 4 + [f"{first}\nmiddle\n{second}"] * 4
    assert extract_texts(spark, weights, htmls) == expected


def test_keeps_article_inside_wrappers_with_boilerplate_like_names(spark, weights):
    text = generate_text(1, 40)
    comment_html = (
        f'<div class="comments"><article>{generate_text(2, 90)}</article></div>'
    )
    cases = {
        f'<a href="#">Skip</a><div id="content-sidebar"><article>{text}</article>{comment_html}': text,
        f'<article class="post share-enabled">{text}</article>{comment_html}': text,
        f'<div class="post comments-open">{text}</div>{comment_html}': text,
        f'<div>{text}</div><div class="related"><article>Read on</article></div>': text,
        f"<aside><article>{text}</article></aside>": "",
        comment_html: "",
    }
    assert extract_texts(spark, weights, cases) == list(cases.values())


def test_weights_round_trip_and_incomplete_save_fails_to_load(spark, weights, tmp_path):
    save_page_weights(spark, weights, str(tmp_path / "whole"))
    assert load_page_weights(spark, str(tmp_path / "whole")) == weights
    (tmp_path / "cut" / "scores" / "_temporary").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        load_page_weights(spark, str(tmp_path / "cut"))
