"""Group duplicate documents so that corpus statistics can count each text once.

Only digests and MinHash signatures are compared, which avoids the full-text shuffle that
`near_duplicates` requires. The trade-off is that similarity is approximate: suitable for
weighting rows, but not for deleting them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    substring,
    xxhash64,
)

from roadair.llm.frames import broadcast_if_small, stored, as_string, with_computed
from roadair.llm.minhash import SimilarityConfig, sketch
from roadair.operators.components import EDGES_PER_CHUNK, connected_components

# Number of one-byte signature values hashed into each LSH bucket key.
LSH_BAND_SIZE = 5


def text_digest() -> Column:
    """Hash `lang` and `text` to 64 bits, treating null text as empty and null `lang` as distinct."""
    lang = as_string("lang")
    return xxhash64(lang.isNull(), lang, coalesce(as_string(), lit("")))


@dataclass(frozen=True)
class DuplicateGroups:
    """`members` maps each duplicated `digest` to `family`, its group's representative digest."""

    members: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> DuplicateGroups:
        """Group exact and near duplicates of `text` within each `lang`, across all rows.

        Identical texts always share a group. A text is also linked to the smallest digest in each
        of its LSH buckets if their signatures meet the match threshold (by default, just over half
        of their shingles in common). Grouping is transitive and independent of row order.
        """

        def compute_signatures(texts: pa.Array) -> list[pa.Array]:
            signatures = sketch(texts, similarity)[1].astype(np.uint8)
            return [
                pa.array([signature.tobytes() for signature in signatures], pa.binary())
            ]

        signatures_df = with_computed(
            docs.select("text", "lang"),
            compute_signatures,
            "signature binary",
            as_string(),
        )
        digests = signatures_df.groupBy(
            text_digest().alias("digest"), as_string("lang").alias("lang"), "signature"
        )
        digests = stored(digests.count(), "copy-signatures")
        edges_df = stored(_find_similar_pairs(digests, similarity), "copy-links")
        near_dups_df = connected_components(
            edges_df.coalesce(edges_df.count() // EDGES_PER_CHUNK + 1)
        )
        exact_dups_df = digests.filter("count > 1").select(col("digest").alias("node"))
        members_df = exact_dups_df.join(near_dups_df, "node", "full").select(
            col("node").alias("digest"), coalesce("component", "node").alias("family")
        )
        return cls(stored(members_df, "copy-families"))

    def one_of_each(self, docs: DataFrame) -> DataFrame:
        """Return `text` and `lang` for all unique rows and one representative per duplicate group."""
        texts_df = docs.select(
            coalesce(as_string(), lit("")).alias("text"),
            as_string("lang").alias("lang"),
        )
        n_members = self.members.count()
        join_condition = text_digest() == col("digest")
        representatives_df = self.members.filter("digest = family")
        unique_df = texts_df.join(
            broadcast_if_small(self.members, n_members), join_condition, "anti"
        )
        canonical_df = texts_df.join(
            broadcast_if_small(representatives_df, n_members), join_condition, "semi"
        )
        return unique_df.union(canonical_df.distinct())

    def with_family(self, df: DataFrame) -> DataFrame:
        """Add the `family` group ID for each `digest`. Rows without duplicates use their own digest."""
        joined_df = df.join(self.members, "digest", "left")
        return joined_df.withColumn("family", coalesce("family", "digest"))


def _find_similar_pairs(
    signatures_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each digest `a` with the smallest digest `b` in each of its LSH buckets, if similar."""

    def count_matches(*columns: pa.Array) -> list[np.ndarray]:
        left, right = (
            np.frombuffer(b"".join(column.to_pylist()), np.uint8) for column in columns
        )
        return [(left == right).reshape(-1, similarity.coordinates).sum(axis=1)]

    def select_signatures(side: str) -> DataFrame:
        return signatures_df.select(
            col("digest").alias(side), col("signature").alias(f"of_{side}")
        )

    bucket_keys = [
        xxhash64("lang", lit(start), substring("signature", start + 1, LSH_BAND_SIZE))
        for start in range(0, similarity.coordinates - LSH_BAND_SIZE + 1, LSH_BAND_SIZE)
    ]
    postings_df = signatures_df.select(
        col("digest").alias("a"), explode(array(*bucket_keys)).alias("bucket")
    )
    min_digests_df = postings_df.groupBy("bucket").agg(
        F.min("a").alias("b"), count("*").alias("n")
    )
    min_digests_df = stored(min_digests_df.filter("n > 1").drop("n"), "copy-buckets")
    pairs_df = (
        postings_df.join(min_digests_df, "bucket")
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )
    pairs_df = (
        stored(pairs_df, "copy-pairs")
        .join(select_signatures("a"), "a")
        .join(select_signatures("b"), "b")
    )
    scored_df = with_computed(
        pairs_df, count_matches, "matches long", col("of_a"), col("of_b")
    )
    return scored_df.filter(col("matches") >= similarity.least_matches).select("a", "b")
