"""Write a corpus as shards of token ids, in training order.

Documents are tokenized once, hash-partitioned into groups, and packed into fixed-length sequences.
Per-group counts give every sequence a global index. A keyed Feistel permutation maps each index
to a global *slot*, without a sort or a lookup table. Slots are dense, so they can be evenly
range-partitioned without sampling. Each partition writes whole shards, in which slot `s` is
stored at a fixed stride:

    shard s // sequences_per_shard, byte (s % sequences_per_shard) * sequence_length * itemsize

Training can therefore read the files sequentially and resume from just a slot number.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, left, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadair.llm.arrays import to_list_array, mix64, lengths_to_offsets, concat_ranges
from roadair.llm.feistel import FeistelPermutation
from roadair.llm.frames import as_valid_utf8
from roadair.llm.sharing import Shards
from roadair.llm.text import chunks
from roadair.llm.vocabulary import Vocabulary
from roadair.sources import filesystem

MANIFEST, INDEX = "manifest.json", "index"

# Bytes of text per encoding batch. Larger batches have more repeated words but use more memory.
ENCODE_BYTES = 4 << 20

# The lowest level at which Zstandard uses the dictionary well; higher ones are slower for little gain.
COMPRESSION_LEVEL = 5

# Offsets are computed in blocks of this many groups; only the block totals go to a single task.
GROUPS_PER_BLOCK = 4096

_INDEX = (
    "slot long, sequence long, shard long, byte_offset long, n_tokens long, doc_ids array<long>,"
    " sha256 string"
)


@dataclass(frozen=True)
class ShardLayout:
    """Output layout settings. `key` seeds the packing and ordering of the documents.

    Documents are packed in groups of about `group_bytes`, and each group's last sequence is padded.
    """

    sequence_length: int = 2048
    sequences_per_shard: int = 2048
    key: str = "0"
    group_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.sequences_per_shard, self.group_bytes) < 1:
            raise ValueError("sequences, shards and groups cannot be empty")


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:08d}.bin"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write the tokenized `text` of every row to shards in `folder` and return the sequence index.

    The index has each sequence's `slot`, its position in packing order (`sequence`), `shard`,
    `byte_offset`, `n_tokens` before padding, the `doc_ids` in it and the `sha256` of its bytes.

    The vocabulary's end token is appended to each text and also used for padding. Null or empty
    text yields only that token, long texts span several sequences, and duplicate rows are kept.
    Document ids may be null, other columns are ignored, and empty input produces no shards. The
    files depend only on the rows and the layout, not on partitioning. Each is written atomically,
    so failed tasks can be retried. The manifest is written last; raises `FileExistsError` if
    `folder` already has one.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, filesystem.join(folder, MANIFEST)):
        raise FileExistsError(f"{folder} already holds token shards")
    folder = filesystem.qualify_path(spark, folder)
    doc_shards = Shards.of(docs, layout.group_bytes, stacked=False)
    groups = doc_shards.docs.withColumnRenamed("shard", "group")
    compression_dict = _build_compression_dictionary(groups, vocabulary)
    tokenized = _tokenized(groups, vocabulary, layout, compression_dict)
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), doc_shards.count
    )
    sequences = _pack_sequences(
        tokenized, vocabulary, layout, compression_dict, n_partitions
    )

    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX))
    index = (
        sequences.repartitionById(n_partitions, "range")
        .drop("range")
        .withColumn("shard", expr(f"slot DIV {layout.sequences_per_shard}"))
        .sortWithinPartitions("slot")
        .mapInArrow(
            lambda batches: _write(batches, folder, compression_dict, index_schema),
            _INDEX,
        )
    )
    index_folder = filesystem.join(folder, f"{INDEX}-{uuid.uuid4().hex}")
    index.write.parquet(index_folder)
    index = spark.read.schema(_INDEX).parquet(index_folder)
    n_sequences, n_tokens = index.agg(count("*"), F.sum("n_tokens")).first()
    manifest = {
        **asdict(layout),
        "n_sequences": n_sequences,
        "n_tokens": n_tokens or 0,
        "dtype": vocabulary.dtype,
        "end_id": vocabulary.end_id,
        "vocabulary": vocabulary.name,
        "vocabulary_sha256": hashlib.sha256(vocabulary.content).hexdigest(),
        "index": index_folder.rpartition("/")[2],
    }
    _write_atomically(folder, MANIFEST, [json.dumps(manifest, indent=2).encode()])
    return index


def read_manifest(folder: str) -> dict:
    """Read the manifest of a fully written shard folder."""
    arrow_fs, path = _resolve_filesystem(folder)
    with arrow_fs.open_input_stream(f"{path}/{MANIFEST}") as source:
        return json.loads(source.read())


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Needs no Spark session."""
    manifest = read_manifest(folder)
    arrow_fs, path = _resolve_filesystem(folder)
    length = manifest["sequence_length"]
    per_shard = manifest["sequences_per_shard"]
    stride = length * np.dtype(manifest["dtype"]).itemsize
    remaining = range(first_slot, manifest["n_sequences"])
    for shard, slots in groupby(remaining, lambda slot: slot // per_shard):
        with arrow_fs.open_input_file(f"{path}/{shard_name(shard)}") as source:
            source.seek(max(first_slot - shard * per_shard, 0) * stride)
            for _ in slots:
                yield np.frombuffer(source.read(stride), manifest["dtype"], length)


def with_group_offsets(
    counts: DataFrame, groups_per_block: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """For each `group` of `n` sequences, add its start offset (`first`) and the overall `total`."""
    n = col("n")
    block = expr(f"group DIV {groups_per_block}")
    group_counts = counts.repartition(block).withColumn("block", block)
    running_window = Window.orderBy("block")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.sum(n).over(running_window) - n
    total = F.sum(n).over(unbounded_window)
    blocks = group_counts.groupBy("block").agg(F.sum(n).alias("n"))
    blocks = blocks.select("block", start.alias("start"), total.alias("total"))
    group_offset = (
        col("start") + F.sum(n).over(Window.partitionBy("block").orderBy("group")) - n
    )
    return group_counts.join(blocks, "block", "left").select(
        "group", n, group_offset.alias("first"), "total"
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder.removeprefix("file://"):
        return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    path = folder.removeprefix("file://").removeprefix("file:")
    return fs.LocalFileSystem(), os.path.abspath(path)


def _write_atomically(folder: str, name: str, parts: Iterator[bytes]) -> None:
    """Write to a unique hidden temporary file, then move it into place once complete."""
    arrow_fs, path = _resolve_filesystem(folder)
    arrow_fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        for part in parts:
            sink.write(part)
    arrow_fs.move(temp_path, f"{path}/{name}")


def _build_compression_dictionary(docs: DataFrame, vocabulary: Vocabulary) -> bytes:
    """Sample token ids as a dictionary, so single sequences compress as well as a long stream.

    Token ids are shuffled twice, and Spark's own codec compresses them poorly. The dictionary does
    not affect the results.
    """
    sample_texts = (
        docs.select(left(as_valid_utf8(), lit(1024))).limit(1024).toArrow()[0]
    )
    token_ids = vocabulary.encoder()(sample_texts) if len(sample_texts) else []
    return b"".join(ids.astype(vocabulary.dtype).tobytes() for ids in token_ids)


def _make_codec(primer: bytes):
    """Return compress and decompress functions for token ids, using `primer` as the dictionary."""
    dictionary = zstandard.ZstdCompressionDict(primer, zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL, dict_data=dictionary)
    return compressor.compress, zstandard.ZstdDecompressor(dictionary).decompress


def _tokenized(
    groups: DataFrame, vocabulary: Vocabulary, layout: ShardLayout, primer: bytes
) -> DataFrame:
    """Return each document's compressed `ids` with end token, `n_tokens` and keyed hash (`draw`)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (compress, _) = vocabulary.encoder(), _make_codec(primer)
        end_token = np.array(vocabulary.end_id, vocabulary.dtype).tobytes()
        for batch in batches:
            for rows in chunks(batch["text"], ENCODE_BYTES, len(batch)):
                token_ids = encode(batch["text"][rows])
                compressed = [
                    compress(ids.astype(vocabulary.dtype).tobytes() + end_token)
                    for ids in token_ids
                ]
                encoded_batch = (
                    batch[rows]
                    .drop_columns("text")
                    .append_column("ids", pa.array(compressed))
                )
                yield encoded_batch.append_column(
                    "n_tokens", pa.array([len(ids) + 1 for ids in token_ids])
                )

    order_hash = xxhash64(lit(layout.key), "doc_id", "text").alias("draw")
    schema = "group long, doc_id long, draw long, ids binary, n_tokens long"
    texts = groups.select("group", "doc_id", order_hash, as_valid_utf8().alias("text"))
    return texts.mapInArrow(tokenize, schema)


def _pack_sequences(
    tokenized: DataFrame,
    vocabulary: Vocabulary,
    layout: ShardLayout,
    primer: bytes,
    n_partitions: int,
) -> DataFrame:
    """Pack each group into sequences, and assign each a `slot` and a range partition (`range`)."""
    length = layout.sequence_length
    dtype = vocabulary.dtype
    end_id = vocabulary.end_id

    def count_sequences(docs: pa.Table) -> pa.Table:
        n_sequences = -(-np.asarray(docs["n_tokens"]).sum() // length)
        return pa.table({"group": docs["group"][:1], "n": [n_sequences]})

    def pack_group(docs: pa.Table, group_offsets: pa.Table) -> pa.Table:
        compress, decompress = _make_codec(primer)
        n, first, total = (
            group_offsets[name][0].as_py() for name in ("n", "first", "total")
        )
        docs = docs.take(_packing_order(docs["draw"].to_pylist()))
        offsets = lengths_to_offsets(np.asarray(docs["n_tokens"]))
        tokens = np.frombuffer(
            b"".join(map(decompress, docs["ids"].to_pylist())), dtype
        )
        tokens = np.pad(tokens, (0, n * length - len(tokens)), constant_values=end_id)
        starts = np.arange(n) * length
        stops = np.minimum(starts + length, offsets[-1])
        first_doc = np.searchsorted(offsets, starts, "right") - 1
        n_docs = np.searchsorted(offsets, stops) - first_doc
        doc_ids = docs["doc_id"].combine_chunks().take(concat_ranges(first_doc, n_docs))
        slots = FeistelPermutation(total, layout.key).forward(first + np.arange(n))
        n_shards = -(-total // layout.sequences_per_shard)
        columns = {
            "range": (
                slots // layout.sequences_per_shard * n_partitions // n_shards
            ).astype(np.int32),
            "slot": slots,
            "sequence": first + np.arange(n),
            "n_tokens": stops - starts,
            "doc_ids": to_list_array(lengths_to_offsets(n_docs), doc_ids),
            "ids": [
                compress(sequence.tobytes()) for sequence in tokens.reshape(n, length)
            ],
        }
        return pa.table(columns)

    # A built-in aggregate would prune the `ids` column, causing Spark to tokenize again instead
    # of reusing the shuffle.
    groups = tokenized.groupBy("group")
    group_offsets = with_group_offsets(
        groups.applyInArrow(count_sequences, "group long, n long")
    )
    schema = "range int, slot long, sequence long, n_tokens long, doc_ids array<long>, ids binary"
    return groups.cogroup(group_offsets.groupBy("group")).applyInArrow(
        pack_group, schema
    )


def _packing_order(order_hashes: list[int]) -> np.ndarray:
    """Return a keyed pseudorandom order for a group's documents that spreads out duplicate rows."""
    seen: Counter[int] = Counter()
    occurrence_indices = np.empty(len(order_hashes), np.uint64)
    for row, order_hash in enumerate(order_hashes):
        occurrence_indices[row] = seen[order_hash]
        seen[order_hash] += 1
    return np.argsort(
        mix64(np.array(order_hashes, np.int64).view(np.uint64) + occurrence_indices)
    )


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, primer: bytes, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream sequences to their shard files in slot order, and yield their index rows."""
    _, decompress = _make_codec(primer)

    def decompress_and_index(
        sequences: Iterator[dict], index: list[dict]
    ) -> Iterator[bytes]:
        for sequence in sequences:
            token_bytes = decompress(sequence.pop("ids"))
            digest = hashlib.sha256(token_bytes).hexdigest()
            index.append(
                {
                    **sequence,
                    "byte_offset": len(index) * len(token_bytes),
                    "sha256": digest,
                }
            )
            yield token_bytes

    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, sequences in groupby(rows, lambda row: row["shard"]):
        index: list[dict] = []
        _write_atomically(
            folder, shard_name(shard), decompress_and_index(sequences, index)
        )
        yield pa.RecordBatch.from_pylist(index, schema)
