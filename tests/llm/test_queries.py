"""Integration tests for the predefined corpus queries and the pipeline on the input tables."""

import hashlib
import html
import re

import pandas as pd
import pytest

import corpus_pipeline
from roadair.llm import queries, queries_sql
from roadair.llm.frames import stored
from roadair.llm.token_shards import read_sequences
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text, table
from tests.llm.test_quality import counts_of
from tests.llm.test_substrings import brute_force_deduplicate
from tests.rows import values


@pytest.fixture(scope="module")
def docs(tables):
    labels = pd.read_parquet(f"{tables}/labels.parquet")
    texts = pd.read_parquet(f"{tables}/documents.parquet")
    return texts.merge(labels, how="left").sort_values("doc_id")


def test_benchmark_overlap(spark, tables):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, tables), expected)


def test_near_copies(spark, tables):
    expected = run_sql(queries_sql.NEAR_COPIES, tables)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_copies(spark, tables), expected)


def test_repeated_passages(spark, tables, docs):
    assert values(queries.repeated_passages(spark, tables)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force_deduplicate(
            zip(docs.doc_id, docs.text)
        )
    ]


def test_document_quality(spark, tables, docs):
    quality_df = queries.document_quality(spark, tables).orderBy("doc_id").toPandas()
    assert list(quality_df.iloc[:, 1:6].itertuples(index=False)) == list(
        map(counts_of, docs.text)
    )
    quality_df = quality_df.merge(docs)
    assert (
        quality_df.kept[(quality_df.quality == 1) & ~quality_df.base_failed].mean()
        > 0.95
    )
    assert quality_df.kept[quality_df.quality == 0].mean() < 0.4


def test_source_mix(spark, tables, docs):
    mix_df = queries.source_mix(spark, tables).toPandas()
    by_source = mix_df.groupby("source", dropna=False)
    assert len(mix_df) == len(docs) and (mix_df.taken <= 3 * mix_df["size"]).all()
    assert by_source.target.first().sum() == pytest.approx(mix_df["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_document_languages(spark, tables, docs):
    result_df = queries.document_languages(spark, tables).toPandas().merge(docs)
    held_out_df = result_df[result_df.held_out].dropna(subset=["lang", "text"])
    assert 0.25 < len(held_out_df) / len(docs) < 0.42
    assert (held_out_df.lang == held_out_df.lang_pred).mean() > 0.97


def test_document_toxicity(spark, tables, docs):
    result_df = queries.document_toxicity(spark, tables).toPandas().merge(docs)
    assert len(result_df) == len(docs) and result_df.score.between(0, 1).all()
    assert result_df.predicted[result_df.held_out & (result_df.toxic == 0)].mean() < 0.1
    assert result_df.predicted[result_df.toxic == 1].mean() > 0.5


def test_url_verdicts(spark, tables):
    result_df = queries.url_verdicts(spark, tables).toPandas()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    matched_df = result_df.dropna(subset="rule")
    assert (
        len(matched_df)
        and (matched_df.verdict == matched_df.rule.map(verdict_by_rule)).all()
    )
    benign_df = result_df[result_df.rule.isna() & ~result_df.host.str.contains("-")]
    assert (benign_df.verdict == "allow").mean() > 0.9


def test_page_texts(spark, tables):
    def extract_article_text(page) -> str:
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        return "\n".join(filter(None, blocks))

    pages = pd.read_parquet(f"{tables}/pages.parquet").sort_values("page_id")
    actual = values(queries.page_texts(spark, tables), "page_id", "text")
    assert actual == list(zip(pages.page_id, map(extract_article_text, pages.html)))


def test_training_sequences(spark, tables, docs):
    index = queries.training_sequences(spark, tables).toPandas()
    assert set(index.doc_ids.explode()) == set(docs.doc_id)
    assert sum(1 for _ in read_sequences(index.folder[0])) == len(index)


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    clean_texts = [generate_text(n, 90) for n in range(40)]
    question = generate_text("question", 20)
    injected_texts = {
        100: clean_texts[0],
        101: replace_random_words(clean_texts[1], 0, 1),
        102: f"{question} {generate_text('leak', 50)}",
    }
    injected_texts |= {103: None, 104: "12 34", 105: EDGE_CASE_TEXTS[-1]}
    texts = [*enumerate(clean_texts), (2, clean_texts[2]), *injected_texts.items()]
    rows = [(n, text, "en", "rare" if n < 40 else None, 0) for n, text in texts]
    docs = table(
        spark, "doc_id long, text string, lang string, source string, score long", rows
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, question)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs.schema
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.schema == schema
        doc_ids_by_stage.append(values(docs, "doc_id"))
    assert doc_ids_by_stage == [
        sorted([*range(40), 2, 100, 101, 102, 105]),
        [*range(40), 102, 105],
        [*range(40), 105],
        [*sorted(list(range(40)) * 3), 105],
    ]
    index = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(index.doc_ids.explode()) == set(doc_ids_by_stage[-1])


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{tables}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
