"""Handle extra fields that providers send outside the declared schema.

Every layer stores them as a JSON object string in the `extras` column. The column is preserved
through landing, cleaning and merging, so schema drift never loses a field. This module explodes
the fields into rows or promotes them to typed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    map_filter,
    schema_of_variant_agg,
    transform_values,
    try_element_at,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructType,
)

from roadair.operators import decoding
from roadair.operators.frames import with_column_no_pushdown
from roadair.schemas import EXTRAS, struct

# Maximum number of fields promoted to columns, most frequent first. The rest stay in `extras`.
MAX_EXTRA_COLUMNS = 200


def _members() -> Column:
    return decoding.variant_to_map(decoding.json_to_variant(col(EXTRAS)))


def explode_extras(
    df: DataFrame, keys: Sequence[str], reserved: Sequence[str] = ()
) -> DataFrame:
    """Explode `extras` into rows of `keys`, `member` and `value`.

    Null and `reserved` fields are skipped. String values are unquoted; all others are JSON.
    A row with no remaining fields appears once, with null `member` and `value`.
    """
    string_map = transform_values(
        _members(), lambda _, value: decoding.variant_to_string(value)
    )
    fields = map_filter(
        string_map, lambda name, text: text.isNotNull() & ~name.isin(*reserved)
    )
    return df.select(*keys, explode_outer(fields).alias("member", "value"))


def with_extra_columns(
    df: DataFrame, taken: Iterable[str] = (), most_columns: int = MAX_EXTRA_COLUMNS
) -> DataFrame:
    """Promote extra fields to columns, inferring each type from all rows.

    A name that collides case-insensitively with a column or `taken` gets the prefix `extra_`.
    Only the `most_columns` most frequent fields are promoted, in case a provider uses dynamic
    keys. The rest stay in `extras`.
    """
    top_fields = (
        df.select(explode(_members()).alias("member", "value"))
        .groupBy("member")
        .agg(schema_of_variant_agg("value").alias("type"), count("*").alias("rows"))
        .orderBy(desc("rows"), "member")
        .take(most_columns)
    )
    used_names = {name.lower() for name in [*taken, *df.columns]}
    columns = {}
    for field_name, variant_type, _ in sorted(top_fields):
        column_name = field_name
        while column_name.lower() in used_names or not column_name[:1].isalnum():
            column_name = f"extra_{column_name}"
        used_names.add(column_name.lower())
        data_type = _to_parquet_type(
            DataType.fromDDL(variant_type.replace("OBJECT<", "STRUCT<"))
        )
        columns[column_name] = try_element_at("_members", lit(field_name)).try_cast(
            data_type
        )
    remaining_extras = decoding.extract_extra_fields(
        decoding.json_to_variant(col(EXTRAS)), [row.member for row in top_fields]
    )
    wide_df = with_column_no_pushdown(df, "_members", _members()).withColumns(columns)
    return wide_df.withColumn(EXTRAS, remaining_extras).drop("_members")


def _to_parquet_type(data_type: DataType) -> DataType:
    """Return the closest plain Parquet type, using JSON text if mixed, empty or ambiguous."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if isinstance(data_type, StructType):
        if 0 < len(data_type) == len({name.lower() for name in data_type.names}):
            return struct(
                **{field.name: _to_parquet_type(field.dataType) for field in data_type}
            )
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()
