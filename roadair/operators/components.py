"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-priority node it is known to be connected to,
using random priorities, then contracts nodes that share a label. The expected number of iterations
is logarithmic regardless of graph diameter (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each task first finds the components within its own partition, so
spatially sorted edges converge in few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from roadair.schemas import LONG, struct
from roadair.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Maximum number of edges, and of bytes, that a task buffers in memory at a time.
EDGES_PER_CHUNK = 2_000_000
BYTES_PER_CHUNK = 16 << 20


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component` ID.

    The ID is a representative node of the component. Pass isolated nodes as self-loops.
    """
    label_history: list[DataFrame] = []
    while True:
        roots = materialize(
            _connect_locally(edges, len(label_history), edges_per_chunk)
        )
        labels = materialize(
            roots.groupBy("node").agg(
                min_by("root", "priority").alias("component"),
                (F.min("root") != F.max("root")).alias("disputed"),
            )
        )
        label_history.append(labels.drop("disputed"))
        if labels.filter("disputed").isEmpty():
            break
        edges = (
            roots.join(label_history[-1], "node")
            .select(col("component").alias("a"), "root")
            .distinct()
            .join(label_history[-1].toDF("root", "b"), "root")
            .filter(col("a") != col("b"))
            .select("a", "b")
            .distinct()
        )

    components = label_history.pop()
    for prev_labels in reversed(label_history):
        components = prev_labels.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = components.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _connect_locally(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Find each node's `root` per chunk: the lowest-priority node reachable within that chunk."""
    node_type = edges.schema["a"].dataType
    priorities = [
        xxhash64(lit(seed), name).alias(f"priority_{name}") for name in ("a", "b")
    ]
    return edges.select("a", "b", *priorities).mapInArrow(
        lambda batches: map(
            _find_local_components, _chunk_batches(batches, edges_per_chunk)
        ),
        struct(node=node_type, root=node_type, priority=LONG),
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        for offset in range(0, len(batch), max_rows):
            part = batch.slice(offset, max_rows)
            is_full = (
                num_rows + len(part) > max_rows
                or num_bytes + part.nbytes > BYTES_PER_CHUNK
            )
            if buffer and is_full:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
            buffer.append(part)
            num_rows += len(part)
            num_bytes += part.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorised union-find: index nodes by priority, then merge trees linked by an edge."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priorities[codes] = np.concatenate([edges["priority_a"], edges["priority_b"]])
    priority_order = np.argsort(priorities)
    nodes = endpoints.dictionary.take(priority_order)
    priorities = priorities[priority_order]

    a, b = np.split(np.argsort(priority_order)[codes], 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
    columns = [nodes, nodes.take(root), pa.array(priorities[root])]
    return pa.record_batch(columns, names=["node", "root", "priority"])
