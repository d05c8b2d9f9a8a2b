"""Cluster near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Index every document by each (coordinate, value) pair of its signature, and count the length of
   each posting list.
2. Apply prefix filtering: two signatures that reach the match threshold share a token among the
   rarest of each, their prefixes. A document is sent to the buckets (`homes`) of the posting lists
   in its prefix. The lists of a duplicate group mostly map to the same bucket, so a document is
   shuffled about twice rather than once per coordinate.
3. Deduplicate identical shingle sets. In each bucket, `minhash.spanning_links` counts collisions
   and verifies candidate pairs, producing at most one edge per document.
4. Split oversized buckets into blocks, and replicate the most typical document (`pivot`) to every
   block. This connects most of a large group in linear time. Then prune members with too many
   unique shingles to match anything. Of the rest, compare only blocks not yet known to be
   connected, so no connection is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadair.llm.arrays import to_list_array, lengths_to_offsets
from roadair.llm.frames import (
    broadcast_if_small,
    temp_column_name,
    stored,
    as_string,
    with_computed,
)
from roadair.llm.minhash import SimilarityConfig, shingle_sets, sketch, spanning_links
from roadair.llm.sharing import Shards, lookup_hashes, expand_duplicates
from roadair.operators.components import EDGES_PER_CHUNK, connected_components
from roadair.operators.frames import with_group_aggregates

# Per-document overhead for the signature and postings, added to the shingle count to size blocks.
SIGNATURE_WEIGHT = 500

_POSTED = (
    "doc_id long, n_shingles long, digest binary, typicality double, homes array<long>,"
    " text string, copies int"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = 4 << 20,
    block_weight: int = 500_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    `component_id` is the smallest id in the connected component, and the row with that id is kept.
    Other input columns are ignored. Null texts and texts without words match nothing. Each row is
    matched on its own text, so duplicate rows get the same result. `component_id` is null only if
    every id in the component is null. `shard_bytes` and `block_weight` (shingles per block of an
    oversized bucket) control task size and do not affect the result.
    """
    postings = stored(
        _build_postings(Shards.of(docs, shard_bytes), similarity), "minhash-postings"
    )
    candidates = postings.filter(col("digest").isNotNull())
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.max("n_shingles").alias("n_shingles"),
        (F.max("n_shingles") + SIGNATURE_WEIGHT).alias("weight"),
        F.max("typicality").alias("typicality"),
        first("homes").alias("homes"),
    )
    sets = stored(sets, "minhash-sets")
    components = _assign_components(sets, candidates, similarity, block_weight)

    labelled = sets.join(components, "digest", "left").select(
        "digest", "first_id", coalesce("component", "digest").alias("component")
    )
    min_id_agg = {"component_id": F.min("first_id")}
    component_ids = with_group_aggregates(
        labelled, ["component"], min_id_agg, ["digest"]
    )
    singletons = postings.filter(col("digest").isNull()).withColumn(
        "component_id", col("doc_id")
    )
    grouped = candidates.join(component_ids.select("digest", "component_id"), "digest")
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    rows = expand_duplicates(singletons.unionByName(grouped))
    return rows.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows of the first document in each group of `near_duplicate_groups`.

    Rows that share an id, including null, count as one document. It is kept if any of its rows is
    first in its group, and is deduplicated to one row per distinct text.
    """
    id_col = temp_column_name()
    count_col = temp_column_name()
    keep_col = temp_column_name()
    keep_flags = (
        near_duplicate_groups(docs, similarity)
        .groupBy(col("doc_id").alias(id_col))
        .agg(count("*").alias(count_col), bool_or("kept").alias(keep_col))
    )
    affected = stored(
        keep_flags.filter(~col(keep_col) | (col(count_col) > 1)), "minhash-verdicts"
    )
    n_affected, n_repeated = affected.agg(count("*"), count_if(keep_col)).first()
    same_id = col("doc_id").eqNullSafe(col(id_col))
    unaffected = docs.join(broadcast_if_small(affected, n_affected), same_id, "anti")
    if not n_repeated:
        return unaffected
    repeated = docs.join(
        broadcast_if_small(affected.filter(keep_col), n_repeated), same_id, "semi"
    )
    return unaffected.union(repeated.dropDuplicates(["doc_id", "text"]))


def _build_postings(shards: Shards, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shard row's shingle count and, for match candidates, its set digest and buckets.

    Only the first document with a given shingle set is compared, so later ones in the same shard
    have their text set to null.
    """

    def emit_hashes(rows: pa.Table) -> tuple[np.ndarray, ...]:
        signatures = sketch(rows["text"], similarity)[1]
        non_empty = np.flatnonzero(signatures.any(axis=1))
        row_indices = np.repeat(non_empty, similarity.coordinates)
        return signatures[non_empty].ravel(), row_indices, row_indices

    def build_shard_postings(rows: pa.Table, replies: pa.Table) -> pa.Table:
        sets, signatures = sketch(rows["text"], similarity)
        buckets, lengths = (
            x.reshape(signatures.shape)
            for x in lookup_hashes(replies, signatures.ravel())
        )
        is_candidate = (buckets >= 0).sum(axis=1) >= similarity.least_matches
        prefix = np.lexsort((signatures[is_candidate], lengths[is_candidate]))[
            :, : similarity.prefix
        ]
        prefix_buckets = np.full((len(rows), similarity.prefix), -1)
        prefix_buckets[is_candidate] = np.sort(
            np.take_along_axis(buckets[is_candidate], prefix, axis=1)
        )
        is_distinct = np.diff(prefix_buckets, prepend=-1) != 0
        digests = [
            (
                hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                if needs_digest
                else None
            )
            for shingles, needs_digest in zip(sets, is_candidate)
        ]
        first_rows = {digest: row for row, digest in reversed(list(enumerate(digests)))}
        is_representative = np.isin(np.arange(len(rows)), list(first_rows.values()))
        is_representative &= is_candidate & (np.asarray(rows["copy"]) == 0)
        columns = {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": pa.array(digests, pa.binary()),
            "typicality": np.log(lengths).mean(axis=1),
            "homes": to_list_array(
                lengths_to_offsets(is_distinct.sum(axis=1)), prefix_buckets[is_distinct]
            ),
            "text": pc.if_else(is_representative, rows["text"], None),
            "copies": rows["copies"],
        }
        return pa.table(columns)

    return shards.apply_with(
        shards.shared_fingerprints(emit_hashes), build_shard_postings, _POSTED
    )


def _assign_components(
    sets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return the connected `component` of each `digest` that has at least one edge."""
    bucket_aggs = {
        "members": count("*"),
        "smallest": F.min("n_shingles"),
        "blocks": ceil(F.sum("weight") / block_weight),
        "pivot": F.max(struct("typicality", "digest"))["digest"],
    }
    bucketed = sets.withColumn("home", explode("homes")).drop("homes")
    members = with_group_aggregates(bucketed, ["home"], bucket_aggs, ["digest"]).filter(
        "members > 1"
    )
    members = stored(members, "minhash-members")

    def find_edges(assignments: DataFrame) -> DataFrame:
        return stored(
            _find_tile_links(assignments, candidates, similarity), "minhash-links"
        )

    all_blocks = sequence(lit(0), col("blocks") - 1)
    own_block = array(_assign_block(col("blocks")))
    blocks = when(col("digest") == col("pivot"), all_blocks).otherwise(own_block)
    block_members = members.withColumn("block", explode(blocks))
    edges = find_edges(
        block_members.withColumns({"facing": col("block"), "component": col("digest")})
    )
    components = _compute_connected_components(edges)

    oversized = members.filter("blocks > 1").drop("blocks")
    if oversized.isEmpty():
        return components
    labelled = _filter_candidates(oversized, candidates, similarity).join(
        components, "digest", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "digest"))
    extra_edges = find_edges(
        _seats_across_blocks(stored(labelled, "minhash-known"), block_weight)
    )
    return (
        components
        if extra_edges.isEmpty()
        else _compute_connected_components(edges.union(extra_edges))
    )


def _with_texts(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the `text` of each shingle set's first document."""
    join_key = struct("digest", col("doc_id").alias("first_id")).alias("set")
    keyed = sets.withColumn("set", struct("digest", "first_id"))
    return keyed.join(
        candidates.filter(col("text").isNotNull()).select(join_key, "text"), "set"
    )


def _filter_candidates(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members with enough shared shingles to match, given their bucket's minimum set size."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        sets = [hashes.view(np.int64) for hashes in shingle_sets(texts, similarity)]
        return [pa.array(sets, pa.list_(pa.int64()))]

    texts = _with_texts(members.select("digest", "first_id").distinct(), candidates)
    unique_counts = (
        with_computed(texts, compute_shingles, "shingles array<long>", as_string())
        .select("digest", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("digest").alias("digest"))
        .filter("sets = 1")
        .groupBy("digest")
        .agg(count("*").alias("n_own"))
    )
    n_shared = col("n_shingles") - coalesce("n_own", lit(0))
    can_match = similarity.reached(
        n_shared, col("n_shingles"), greatest("smallest", n_shared)
    )
    return members.join(unique_counts, "digest", "left").filter(can_match).drop("n_own")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("digest", "home"), n_blocks)


def _seats_across_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Split oversized buckets into new blocks, and replicate members for each block pair to compare.

    A component that fills at least half a block in a bucket gets its own block group (`party`),
    whose blocks are never compared with each other. All other members share the block group with
    an empty key.
    """
    weighted = with_group_aggregates(
        members, ["home", "component"], {"together": F.sum("weight")}, ["digest"]
    )
    is_large = 2 * col("together") >= block_weight
    group_key = when(is_large, col("component")).otherwise(lit(b""))
    grouped_members = stored(weighted.withColumn("party", group_key), "minhash-parties")

    bucket_window = Window.partitionBy("home")
    block_groups = (
        grouped_members.groupBy("home", "party")
        .agg(ceil(F.sum("weight") / block_weight).alias("blocks"))
        .withColumn("stop", F.sum("blocks").over(bucket_window.orderBy("party")))
        .withColumn("total", F.sum("blocks").over(bucket_window))
    )
    n_target_blocks = col("total") - when(length("party") > 0, col("blocks")).otherwise(
        0
    )
    return (
        grouped_members.join(
            block_groups.filter(n_target_blocks > 0), ["home", "party"]
        )
        .withColumn("block", col("stop") - 1 - _assign_block(col("blocks")))
        .withColumn(
            "facing", explode(sequence("stop", col("stop") + n_target_blocks - 1))
        )
        .withColumn("facing", col("facing") % col("total"))
    )


def _find_tile_links(
    assignments: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the spanning edges of each tile, a pair of blocks (`block`, `facing`) within a bucket."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("typicality", "descending"), ("digest", "ascending")])
        block, low, high = (np.asarray(tile[name]) for name in ("block", "low", "high"))
        component_labels = np.asarray(
            tile["component"].combine_chunks().dictionary_encode().indices
        )
        sides = np.flatnonzero(block == low), np.flatnonzero(block == high)
        edges = spanning_links(
            *sketch(tile["text"], similarity), component_labels, *sides, similarity
        )
        a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table({"a": tile["digest"].take(a), "b": tile["digest"].take(b)})

    low = least("block", "facing").alias("low")
    high = greatest("block", "facing").alias("high")
    return (
        _with_texts(assignments, candidates)
        .select("home", low, high, "block", "digest", "component", "typicality", "text")
        .groupBy("home", "low", "high")
        .applyInArrow(find_tile_edges, "a binary, b binary")
    )


def _compute_connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, coalescing to a full chunk of edges per task to minimize passes."""
    coalesced = edges.coalesce(edges.count() // EDGES_PER_CHUNK + 1)
    return connected_components(coalesced).withColumnRenamed("node", "digest")
