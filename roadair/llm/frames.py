"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadair.llm.text import CHUNK_BYTES, CHUNK_ROWS, chunks
from roadair.operators.frames import with_column_no_pushdown
from roadair.session import new_work_dir

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 1_000_000


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def as_string(column: str = "text") -> Column:
    """Cast a column to string, including an all-null column of `NullType`."""
    return col(column).cast("string")


def as_valid_utf8(column: str = "text") -> Column:
    """Like `as_string`, but replace invalid UTF-8 with U+FFFD so the text can be decoded."""
    return make_valid_utf8(as_string(column))


def with_computed(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema_ddl: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
    once: bool = True,
) -> DataFrame:
    """Add or replace the columns declared in `schema_ddl` using an Arrow UDF.

    `compute` receives a chunk of each input as an Arrow array and returns one array per field.
    The first input must be text; its size determines the chunks. Other columns stay in the JVM.
    With `once=True`, filter pushdown cannot cause the UDF to be evaluated again. Otherwise, the
    UDF can share its Python worker, and its copy of the text, with the next step.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_schema))]
        for rows in chunks(columns[0], chunk_bytes, chunk_rows):
            arrays = list(compute(*(column[rows] for column in columns)))
            batch = pa.record_batch(arrays, names=arrow_schema.names).cast(arrow_schema)
            results.append(batch.to_struct_array())
        return pa.concat_arrays(results)

    temp_col = temp_column_name()
    struct = arrow_udf(compute_in_chunks, schema)(*inputs)
    computed = (
        with_column_no_pushdown(df, temp_col, struct)
        if once
        else df.withColumn(temp_col, struct)
    )
    return computed.withColumns(
        {name: col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared work directory and read it back.

    Like a checkpoint, it survives executor loss, but it is compressed and supports column pruning.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    df: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table if `n_rows <= max_rows`, avoiding a shuffle join."""
    return broadcast(df) if n_rows <= max_rows else df


def uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(
    df: DataFrame, label_col: str, key_col: str, max_per_label: int
) -> DataFrame:
    """Return a deterministic stratified sample of at most `max_per_label` rows per non-null label.

    Rows are deduplicated on `key_col` within each label so duplicates cannot dominate the sample.
    Sampling thresholds are computed from hashes alone; only rows that pass them are shuffled.
    """
    hash_col = temp_column_name()
    temp_col = temp_column_name()
    hashed = df.where(col(label_col).isNotNull()).withColumn(hash_col, uniform(key_col))
    oversample_size = 1.2 * max_per_label + 4 * math.sqrt(max_per_label)
    rate = (oversample_size / approx_count_distinct(hash_col)).alias(temp_col)
    rates = stored(hashed.groupBy(label_col).agg(rate), "sample-rates")
    candidates = hashed.join(broadcast_if_small(rates, rates.count()), label_col)
    candidates = candidates.where(col(hash_col) <= col(temp_col)).dropDuplicates(
        [label_col, hash_col]
    )
    ranked = candidates.withColumn(
        temp_col, row_number().over(Window.partitionBy(label_col).orderBy(hash_col))
    )
    return ranked.where(col(temp_col) <= max_per_label).drop(hash_col, temp_col)
