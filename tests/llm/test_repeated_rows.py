"""Tests for skewed corpora where most rows are exact duplicates of a few, including the ID."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roadair.llm.near_duplicates import near_duplicate_groups
from roadair.llm.sharing import Shards, expand_duplicates
from roadair.llm.substrings import remove_duplicate_substrings
from roadair.llm.token_shards import ShardLayout, read_sequences, write_token_shards
from roadair.llm.vocabulary import Vocabulary
from tests.llm.corpus import generate_text, table

SHARD_BYTES = 40_000
TEXT = generate_text("repeated", 60)
NAMELESS = generate_text("nameless", 30)
ROWS = [(n, generate_text(n, 30)) for n in range(10, 210)]
ROWS += [(5, TEXT)] * 1000 + [(6, TEXT)] * 3 + [(7, f"{TEXT} more")]
ROWS += [(None, NAMELESS)] * 401 + [(None, None)] * 400


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, "doc_id long, text string", ROWS).withColumn(
        "copies", lit("own")
    )


def count_row_occurrences(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("stacked", [True, False])
def test_sharding_limits_shard_size_and_preserves_rows(docs, stacked):
    sharded_df = Shards.of(docs, SHARD_BYTES, stacked).docs
    assert max(count_row_occurrences(sharded_df, "shard").values()) < 70
    assert count_row_occurrences(
        expand_duplicates(sharded_df), "doc_id", "text"
    ) == Counter(ROWS)


def test_duplicate_rows_have_same_substrings_removed(docs):
    remaining_text = {6: "", 7: " more"}
    expected = Counter(
        (doc_id, remaining_text.get(doc_id, text or "")) for doc_id, text in ROWS
    )
    assert (
        count_row_occurrences(
            remove_duplicate_substrings(docs, shard_bytes=SHARD_BYTES), "doc_id", "text"
        )
        == expected
    )


def test_duplicate_rows_share_a_near_duplicate_group(docs):
    expected = Counter((doc_id, {6: 5, 7: 5}.get(doc_id, doc_id)) for doc_id, _ in ROWS)
    groups_df = near_duplicate_groups(docs, shard_bytes=SHARD_BYTES)
    assert count_row_occurrences(groups_df, "doc_id", "component_id") == expected


def test_all_duplicate_rows_are_written_to_token_shards(docs, tmp_path):
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    layout = ShardLayout(sequence_length=256, group_bytes=SHARD_BYTES)
    index = (
        write_token_shards(docs, str(tmp_path), vocabulary, layout)
        .sort("sequence")
        .collect()
    )
    sequences = list(read_sequences(str(tmp_path)))
    stream = np.concatenate([sequences[row.slot][: row.n_tokens] for row in index])
    actual = np.split(stream, np.flatnonzero(stream == vocabulary.end_id)[:-1] + 1)
    expected = vocabulary.encoder()(pa.array([text for _, text in ROWS]))
    assert sorted(ids[:-1].tolist() for ids in actual) == sorted(
        ids.tolist() for ids in expected
    )
