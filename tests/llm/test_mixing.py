"""Tests for source mixing: target sizes, upsampling and Pareto sampling."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadair.llm.frames import uniform
from roadair.llm.mixing import MixConfig, mix_sources, plan_mix, with_targets
from roadair.llm.queries import standard_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.rows import values

SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig({"large": 1, "small": 5, None: 2})


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["large"] * 3000 + ["small"] * 50 + [None] * 900 + ["unwanted"] * 50
    return table(
        spark,
        SCHEMA,
        [(n, "w " * (n % 40), source) for n, source in enumerate(sources)],
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 5),
        ("b", 100, 2),
        ("c", 890, 1),
        ("empty", 0, 9),
        ("unwanted", 200, 0),
    ]
    sources = table(spark, "source string, source_size long, weight double", rows)
    for total, expected_c in ((1, 870), (9, 2670)):
        targets = dict(
            values(with_targets(sources, MixConfig({}, total)), "source", "target")
        )
        assert targets == {
            "a": 30,
            "b": 300,
            "c": expected_c,
            "empty": 0,
            "unwanted": 0,
        }


def test_standard_weights_follow_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "Z", "s10", "s2", "\uffff", "😀", None]
    weights = standard_mix(
        table(spark, "source string", zip(sorted_sources[::-1] * 2))
    ).weights
    assert dict(values(weights)) == dict(zip(sorted_sources, [5, 2, 1] * 3))


def test_samples_top_ranked_documents_with_total_size_closest_to_target(docs):
    plan = (
        plan_mix(docs, MIX)
        .withColumn("draw", uniform(lit(0), "doc_id", "text"))
        .toPandas()
    )
    by_source = plan.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(plan["size"].sum())
    for _, rows in by_source:
        odds = rows.draw / (1 - rows.draw) / (rows.inclusion / (1 - rows.inclusion))
        rows = rows.assign(odds=odds).sort_values(["odds", "draw"])
        full_copies, remainder = divmod(rows.target.iloc[0], rows.source_size.iloc[0])
        n_sampled = np.abs(np.append(0, rows["size"].cumsum()) - remainder).argmin()
        assert rows.copies.tolist() == [full_copies + 1] * n_sampled + [full_copies] * (
            len(rows) - n_sampled
        )
    assert dict(plan.groupby("source").copies.max()) == {
        "large": 1,
        "small": 3,
        "unwanted": 0,
    }


def test_samples_fixed_document_count_with_unequal_probabilities(spark):
    docs = table(spark, SCHEMA, [(n, "one two", "a") for n in range(8000)])
    config = MixConfig(
        {"a": 1}, 0.4, priority=lambda _: col("doc_id") % 2 * 2 + 1, fixed="documents"
    )
    plan = plan_mix(docs, config).toPandas()
    assert plan.copies.sum() == 3200
    sampling_rates = plan.groupby("inclusion").copies.mean()
    assert list(sampling_rates.index) == pytest.approx([0.2, 0.6])
    assert list(sampling_rates) == pytest.approx([0.2, 0.6], abs=0.02)


def test_mix_replicates_rows_unchanged_regardless_of_partitioning(docs):
    planned_copies = values(plan_mix(docs, MIX), "doc_id", "copies")
    conflicting_df = docs.withColumn("copies", lit("own")).repartition(7)
    expected = [
        (doc_id, "own") for doc_id, copies in planned_copies for _ in range(copies)
    ]
    assert values(mix_sources(conflicting_df, MIX), "doc_id", "copies") == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, text, "large") for text in EDGE_CASE_TEXTS]
    rows += [(1, "a b", None)] * 3 + [(2, "", "small")]
    plan = plan_mix(table(spark, SCHEMA, rows).withColumn("size", lit("own")), MIX)
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    assert values(plan, "size") == sorted(sizes)
    assert values(plan.where("doc_id > 0"), "target", "copies") == [
        (0, 0),
        *[(18, 3)] * 3,
    ]
    assert mix_sources(table(spark, SCHEMA, []), MIX).collect() == []


def test_samples_all_duplicate_rows_when_closer_to_target(spark):
    docs = table(spark, SCHEMA, [(1, "one two", "a")] * 1000)
    assert mix_sources(docs, MixConfig({"a": 1}, 0.9)).count() == 1000


def test_zero_priority_documents_fill_sample_in_draw_order(spark):
    docs = table(spark, SCHEMA, [(n, "one two", "a") for n in range(3000)])
    config = MixConfig(
        {"a": 1}, 0.5, priority=lambda _: (col("doc_id") < 1000).cast("int")
    )
    plan = (
        plan_mix(docs, config)
        .withColumn("draw", uniform(lit(0), "doc_id", "text"))
        .toPandas()
    )
    sorted_plan = plan.sort_values(["inclusion", "draw"], ascending=[False, True])
    assert sorted_plan.copies.tolist() == [1] * 1500 + [0] * 1500
