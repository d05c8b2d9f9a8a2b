"""Find the fingerprints in each shard of a corpus that also occur in other documents.

Fingerprint frequencies are skewed: most are unique, and a few are very common. Each shard
therefore emits its distinct fingerprints once, with counts, and receives replies only for the
shared ones. A fingerprint is shuffled once per shard, however many documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    nullifzero,
    octet_length,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from roadair.llm.arrays import (
    KeyIndex,
    collect_by_key,
    run_start_mask,
    flat,
    list_lengths,
    run_offsets,
)
from roadair.llm.frames import broadcast_if_small, stored, as_string

# A fingerprint is the upper 48 bits of a hash. In the shuffle, the lower bits encode its location.
LOCATION_BITS = 16
_LOCATION_MASK = np.uint64((1 << LOCATION_BITS) - 1)

# Estimated per-row overhead on top of the text, which limits the rows in a shard of tiny texts.
ROW_BYTES = 1024

# Returns the hashes in a shard's table, in row order, with the row index and location of each.
HashEmitter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Shards:
    """Documents (`doc_id`, `text`), hash-partitioned on both columns into `count` shards.

    Duplicate rows that would overflow a shard are collapsed into fewer rows, each representing
    `copies` duplicates starting at index `copy`. All other rows have `copies` = 1. Within a query,
    all steps on the same shards reuse a single shuffle of the texts.
    """

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int, stacked: bool = True) -> Shards:
        """Split `docs` into shards of about `shard_bytes`, regardless of its current partitioning.

        If `stacked` is false, each copy of a heavily duplicated row is assigned a shard separately.
        """
        docs = docs.select(col("doc_id").cast("long"), as_string().alias("text"))
        row_hash = xxhash64("doc_id", "text")
        row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
        key_stats = docs.groupBy(row_hash.alias("identity")).agg(
            F.sum(row_size).alias("weight"),
            ((F.count("*") > 1) & (F.sum(row_size) > shard_bytes)).alias("crowded"),
        )
        total_bytes, n_hot_keys = key_stats.agg(
            F.sum("weight"), count_if("crowded")
        ).first()
        rows = docs.withColumns({"copy": lit(0).cast("long"), "copies": lit(1)})
        if n_hot_keys:
            hot_keys = stored(
                key_stats.filter("crowded").select("identity"), "repeated-rows"
            )
            hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
            same_key = row_hash == col("identity")
            collapsed = _collapse_duplicates(docs.join(hot_keys, same_key, "semi"))
            rows = rows.join(hot_keys, same_key, "anti").union(
                collapsed if stacked else _explode_copies(collapsed)
            )
        n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)
        shard = pmod(xxhash64("doc_id", "text", nullifzero("copy")), n_shards)
        return cls(rows.withColumn("shard", shard), n_shards)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard. Rows are sorted, so every call sees them in the same order."""
        return self.docs.groupBy("shard").applyInArrow(
            lambda rows: func(_sort_rows(rows)), schema
        )

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `messages` by `shard` and apply `func` to each pair of tables."""
        cogrouped = self.docs.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, shard_messages: func(_sort_rows(rows), shard_messages), schema
        )

    def shared_fingerprints(self, emit_hashes: HashEmitter) -> DataFrame:
        """Return the fingerprints found in two or more rows, as replies for `lookup_hashes`."""
        n_buckets = np.uint64(self.count // 2 + 1)
        requests = self.apply(
            lambda rows: _build_hash_requests(
                rows["shard"][0], *emit_hashes(rows), n_buckets
            ),
            "bucket long, sightings array<long>, counts array<int>, sender long",
        )
        schema = "shard long, fingerprints array<long>, homes array<long>, counts array<long>"
        return requests.groupBy("bucket").applyInArrow(_build_hash_replies, schema)


def expand_duplicates(results: DataFrame) -> DataFrame:
    """Repeat each result row `copies` times and drop the `copies` column."""
    exploded_copies = explode(array_repeat(lit(0), col("copies")))
    return results.withColumn("copies", exploded_copies).drop("copies")


def lookup_hashes(
    replies: pa.Table, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's first location and the number of rows in the corpus that contain it.

    The first location (`homes`) is taken across all shards, and is -1 if only one row has the hash.
    The fingerprints of a duplicated passage mostly share a first location, so the passage can be
    shuffled as a unit.
    """
    fingerprints = flat(replies["fingerprints"]).view(np.uint64)
    order = np.argsort(fingerprints)
    indices = KeyIndex(fingerprints[order]).find(hashes & ~_LOCATION_MASK)
    first_locations = np.append(flat(replies["homes"])[order], -1)
    return (
        first_locations[indices],
        np.append(flat(replies["counts"])[order], 1)[indices],
    )


def _collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Collapse `n` identical rows into about sqrt(n) rows, each representing about sqrt(n) copies.

    This bounds both the number of rows grouped together and the fan-out when each is expanded.
    """
    n = col("count")
    chunk_size = ceil(sqrt("count"))
    counted = docs.groupBy("doc_id", "text").count()
    numbered = counted.withColumn("copy", explode(sequence(lit(0), n - 1, chunk_size)))
    copies = least(chunk_size, n - col("copy")).cast("int").alias("copies")
    return numbered.select("doc_id", "text", "copy", copies)


def _explode_copies(collapsed: DataFrame) -> DataFrame:
    copy_index = explode(sequence("copy", col("copy") + col("copies") - 1)).alias(
        "copy"
    )
    repartitioned = collapsed.repartition("doc_id", "text", "copy")
    return repartitioned.select("doc_id", "text", copy_index, lit(1).alias("copies"))


def _sort_rows(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in ("doc_id", "text", "copy")])


def _build_hash_requests(
    shard: pa.Scalar,
    hashes: np.ndarray,
    rows: np.ndarray,
    locations: np.ndarray,
    n_buckets: int,
) -> pa.Table:
    fingerprints = hashes & ~_LOCATION_MASK
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    run_starts = run_offsets(fingerprints)[:-1]
    counts = np.add.reduceat(
        run_start_mask(fingerprints, rows[order]), run_starts, dtype=np.int32
    )
    packed_keys = fingerprints[run_starts] | np.minimum(
        locations[order[run_starts]].astype(np.uint64), _LOCATION_MASK
    )
    buckets = (packed_keys >> np.uint64(LOCATION_BITS)) % n_buckets
    table = collect_by_key(
        "bucket", buckets, sightings=packed_keys.view(np.int64), counts=counts
    )
    return table.append_column("sender", pa.repeat(shard, len(table)))


def _build_hash_replies(announced: pa.Table) -> pa.Table:
    packed_keys = flat(announced["sightings"]).view(np.uint64)
    order = np.argsort(packed_keys)
    offsets = run_offsets(packed_keys[order] & ~_LOCATION_MASK)
    totals = np.add.reduceat(
        flat(announced["counts"])[order], offsets[:-1], dtype=np.int64
    )
    is_shared = totals > 1
    order = order[np.repeat(is_shared, np.diff(offsets))]
    run_lengths = np.diff(offsets)[is_shared]
    shard_ids = np.repeat(
        np.asarray(announced["sender"]), list_lengths(announced["sightings"])
    )
    shard_ids = shard_ids[order]
    packed_keys = packed_keys[order]
    locations = shard_ids << LOCATION_BITS | (packed_keys & _LOCATION_MASK).view(
        np.int64
    )
    return collect_by_key(
        "shard",
        shard_ids,
        fingerprints=(packed_keys & ~_LOCATION_MASK).view(np.int64),
        homes=np.repeat(
            np.minimum.reduceat(locations, np.cumsum(run_lengths) - run_lengths),
            run_lengths,
        ),
        counts=np.repeat(totals[is_shared], run_lengths),
    )
