"""Tests for the Feistel permutation, tokenizers and lossless token shard round trips."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roadair.llm import token_shards
from roadair.llm.feistel import FeistelPermutation
from roadair.llm.token_shards import (
    ShardLayout,
    with_group_offsets,
    read_manifest,
    read_sequences,
    shard_name,
    write_token_shards,
)
from roadair.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.rows import values

LAYOUT = ShardLayout(
    sequence_length=64, sequences_per_shard=1000, key="test", group_bytes=200_000
)
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "<|endoftext|>",
            "é" * 20_000,
            *(generate_text(n, n) for n in range(99)),
        ]
    )
]
ROWS += [(None, "no id"), *[(500, "thrice")] * 3]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoders(vocabulary):
    """Return the encoder under test and a reference tiktoken encoding."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return vocabulary.encoder(), reference


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards") / "a folder"
    docs = table(spark, "doc_id long, text string", ROWS).withColumn("slot", lit("own"))
    index = write_token_shards(docs, str(output_dir), vocabulary, LAYOUT)
    return output_dir, index.orderBy("slot").collect()


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 70_000])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_different_keys_give_uncorrelated_permutations_on_large_domain():
    indices = np.arange(20_000)
    permuted_indices = [
        FeistelPermutation(10**15, key).forward(indices) for key in "ab"
    ]
    assert np.abs(np.corrcoef([indices, *permuted_indices]) - np.eye(3)).max() < 0.03


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text("as' \n\t1.é\u00a0\u2003", max_size=30), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_reference(encoders, texts):
    encode, reference = encoders
    actual = [ids.tolist() for ids in encode(pa.array(texts))]
    assert actual == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize(
    "unit", ["の漢字。", "entry\n", '{"name":1},', "the", "\n", "\xa0 "]
)
def test_long_text_without_word_breaks_matches_reference(encoders, unit):
    encode, reference = encoders
    texts = [
        prefix + unit * 20_001 + suffix
        for prefix in ("", "x")
        for suffix in ("", "y", " y", "\x1c")
    ]
    actual = [ids.tolist() for ids in encode(pa.array(texts))]
    assert [
        ids == reference.encode_ordinary(text) for ids, text in zip(actual, texts)
    ] == [True] * 8


def test_encodes_whitespace_run_exceeding_tokenizer_regex_limit(encoders):
    encode, reference = encoders
    prefix_ids, newline_ids, suffix_ids = map(
        reference.encode_ordinary, ("x", "\n\n", "\ny")
    )
    [ids] = encode(pa.array(["x" + "\n\n" * 600_000 + "\ny"]))
    assert np.array_equal(ids, prefix_ids + newline_ids * 600_000 + suffix_ids)


def test_supports_json_and_sentencepiece_vocabularies(encoders):
    texts = ["Héllo <|endoftext|> </s>", ""]
    json_vocab = Vocabulary.load("byte_bpe_50k.json")
    assert json_vocab.end_id == 50_256
    assert json_vocab.encoder()(pa.array(texts))[0].tolist() == encoders[
        1
    ].encode_ordinary(texts[0])
    spm_vocab = Vocabulary.load("piece_bpe_32k.model")
    decode = sentencepiece.SentencePieceProcessor(model_proto=spm_vocab.content).decode
    assert [
        decode(ids.tolist()) for ids in spm_vocab.encoder()(pa.array(texts))
    ] == texts


def test_shards_round_trip_all_texts(written, vocabulary, encoders):
    output_dir, index = written
    sequences = list(read_sequences(str(output_dir)))
    slots = FeistelPermutation(len(sequences), LAYOUT.key).forward(
        np.arange(len(sequences))
    )
    assert [index[slot].sequence for slot in slots] == list(range(len(index)))
    stream = np.concatenate([sequences[slot][: index[slot].n_tokens] for slot in slots])
    *encoded_texts, remainder = np.split(
        stream, np.flatnonzero(stream == vocabulary.end_id) + 1
    )
    assert (
        not len(remainder) and len(stream) == read_manifest(str(output_dir))["n_tokens"]
    )
    decoded = Counter(encoders[1].decode(ids[:-1].tolist()) for ids in encoded_texts)
    assert decoded == Counter(text or "" for _, text in ROWS)
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }
    assert sum(row.doc_ids.count(500) for row in index) >= 3


def test_slots_have_fixed_stride_and_reads_resume_from_any_slot(written):
    output_dir, index = written
    shards = [path.read_bytes() for path in sorted(output_dir.glob("*.bin"))]
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {1000 * 128}
    for slot, row in enumerate(index):
        assert (row.slot, row.shard, row.byte_offset) == (
            slot,
            slot // 1000,
            slot % 1000 * 128,
        )
        content = shards[row.shard][row.byte_offset : row.byte_offset + 128]
        assert hashlib.sha256(content).hexdigest() == row.sha256
    for slot in (999, 1000, 1500, len(index)):
        resumed = b"".join(
            ids.tobytes() for ids in read_sequences(str(output_dir), slot)
        )
        assert resumed == b"".join(shards)[slot * 128 :]


def test_rerun_after_partial_write_produces_identical_shards(
    spark, written, vocabulary, tmp_path
):
    (tmp_path / shard_name(0)).write_bytes(b"torn")
    docs = table(spark, "doc_id long, text string", ROWS[::-1]).repartition(3)
    write_token_shards(docs, str(tmp_path), vocabulary, LAYOUT)
    for shard in written[0].glob("*.bin"):
        assert (tmp_path / shard.name).read_bytes() == shard.read_bytes()
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path), vocabulary, LAYOUT)


def test_handles_empty_input(spark, vocabulary, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), vocabulary).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []


@pytest.mark.parametrize("groups_per_block", [1, 7, 1000])
def test_group_offsets_are_cumulative_across_blocks(spark, groups_per_block):
    groups = [n * n for n in range(20)]
    sizes = [group % 5 + 1 for group in groups]
    counts_df = table(spark, "group long, n long", zip(groups, sizes))
    expected = [(group, sum(sizes[:i]), sum(sizes)) for i, group in enumerate(groups)]
    assert (
        values(
            with_group_offsets(counts_df, groups_per_block), "group", "first", "total"
        )
        == expected
    )


def test_each_text_is_tokenized_once(spark, vocabulary, tmp_path, monkeypatch):
    n_texts = spark.sparkContext.accumulator(0)
    original_fn = token_shards._tokenized

    def count_rows(batches):
        for batch in batches:
            n_texts.add(len(batch))
            yield batch

    def tokenize_spy(*args):
        df = original_fn(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(token_shards, "_tokenized", tokenize_spy)
    docs = documents(spark, (generate_text(n, 200) for n in range(300)))
    write_token_shards(docs, str(tmp_path), vocabulary, LAYOUT)
    assert n_texts.value == 300
