"""Check distributed operators against plain Python, using small chunk sizes to force splits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadair.operators import components
from roadair.operators.frames import with_group_aggregates
from roadair.operators.quantiles import exact_quantiles
from roadair.operators.spells import merge_intervals
from roadair.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct
from roadair.session import create_small_dataframe
from tests.rows import values


def test_group_aggregates_handle_skewed_and_null_keys(spark):
    rows = list(enumerate(["hot"] * 3000 + [None] * 5 + ["rare"]))
    df = create_small_dataframe(spark, rows, struct(id=LONG, key=STRING))
    result_df = with_group_aggregates(
        df, ["key"], {"size": count("*")}, spread_by=["id"]
    )
    sizes = Counter(key for _, key in rows)
    assert values(result_df) == [(row_id, key, sizes[key]) for row_id, key in rows]


@pytest.mark.parametrize("accuracy", [40, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.lognormal(0, 3, 30_000),
        "narrow": 1 + rng.random(5_000) * 1e-9,
        "tied": rng.integers(-2, 3, 5_001).astype(float),
        None: np.repeat([1.0, 2.0], 500),
        **{f"few {size}": rng.normal(size=size) for size in range(1, 25)},
    }
    rows = [
        (key, value)
        for key, group in groups.items()
        for value in [*group.tolist(), None]
    ]
    df = create_small_dataframe(spark, rows, struct(key=STRING, x=DOUBLE)).repartition(
        7
    )
    probabilities = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}

    result = exact_quantiles(
        df, ["key"], "x", probabilities, ["x"], accuracy=accuracy
    ).collect()

    assert len(result) == len(groups)
    for key, size, *quantiles in result:
        assert size == len(groups[key])
        expected = np.quantile(groups[key], list(probabilities.values()))
        assert quantiles == pytest.approx(expected, rel=1e-14, abs=1e-14)


@pytest.mark.parametrize("block_size", [1, 7, 40, 10_000])
def test_merged_intervals_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    rows = [
        (key, ts, ts, rng.random() < 0.8, 1)
        for key in "ab"
        for ts in sorted(rng.sample(range(-300, 300), 300))
    ]
    expected = []
    for key, ts, _, state, _ in rows:
        if expected and expected[-1][:2] == [key, state] and ts - expected[-1][3] <= 4:
            expected[-1][3:] = ts, expected[-1][4] + 1
        else:
            expected.append([key, state, ts, ts, 1])

    schema = struct(key=STRING, start=LONG, end=LONG, state=BOOLEAN, size=LONG)
    intervals_df = merge_intervals(
        create_small_dataframe(spark, rows, schema),
        ["key"],
        4,
        block_size,
        {"size": F.sum},
        alike=["state"],
    )
    assert values(intervals_df) == sorted(map(tuple, expected))


def test_connected_components_converge_in_few_passes_on_chains_and_hubs(
    spark, monkeypatch
):
    chain = [(n, n + 1) for n in range(3000)]
    hub = [(5000, n) for n in range(5001, 6000)]
    ring = [(7000 + n, 7000 + (n + 1) % 50) for n in range(50)] * 2
    edges = chain + hub + ring + [(9000, 9000)]
    random.Random(3).shuffle(edges)

    passes = []
    connect = components._connect_locally
    monkeypatch.setattr(
        components, "_connect_locally", lambda *args: passes.append(1) or connect(*args)
    )
    components_df = components.connected_components(
        create_small_dataframe(spark, edges, struct(a=LONG, b=LONG)),
        edges_per_chunk=100,
    )

    nodes_by_component = defaultdict(list)
    for node, component in values(components_df):
        nodes_by_component[component].append(node)
    expected_ranges = [(0, 3001), (5000, 6000), (7000, 7050), (9000, 9001)]
    assert sorted(nodes_by_component.values()) == [
        list(range(*span)) for span in expected_ranges
    ]
    assert 2 < len(passes) <= 12


def test_edge_chunks_stay_within_byte_limit_for_long_node_ids():
    node_ids = pa.array([f"{n:0100d}" for n in range(10_000)])
    batches = [pa.record_batch({"a": node_ids, "b": node_ids})] * 50
    chunks = list(components._chunk_batches(iter(batches), components.EDGES_PER_CHUNK))
    assert sum(map(len, chunks)) == 500_000
    assert max(map(len, chunks)) * 200 <= 16 << 20
