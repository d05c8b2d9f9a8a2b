"""Parse JSON into typed columns, rejecting malformed syntax but tolerating type mismatches.

A document is accepted only if it is exactly one JSON object, so a truncated file never yields
partial results. In a valid document, a field of the wrong type becomes null without affecting
other fields. Parsing is streamed and each record becomes a separate variant, so document size is
not a constraint.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    create_map,
    format_string,
    from_json,
    get,
    left,
    length,
    lit,
    map_filter,
    overlay,
    schema_of_variant,
    substring_index,
    to_json,
    to_variant_object,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from roadair.operators.frames import with_column_no_pushdown
from roadair.schemas import BOOLEAN, STRING, struct

VARIANT = VariantType()

# String fields that a provider may also send as numbers.
ID_FIELDS = frozenset({"location_id"})

# The parser reads these from the session config. JSON allows duplicate keys; the last one is kept.
_REQUIRED_SPARK_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.json.enablePartialResults": "true",
}
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}

# The wrapper, end sentinel and corrupt-record fields get random names so input cannot spoof them.
_WRAPPER, _END_MARK, _COMPLAINT = (f"_{uuid.uuid4().hex}" for _ in range(3))


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    values: Sequence[str] = (),
    arrays: Sequence[str] = (),
) -> DataFrame:
    """Parse selected fields of `text` into a struct column; null unless it is a single JSON object.

    Fields in `values` become variants. Fields in `arrays` become arrays of variants, or null if
    they are not JSON arrays.
    """
    for key, value in _REQUIRED_SPARK_CONF.items():
        df.sparkSession.conf.set(key, value)
    # The parser ignores trailing content, so detect it by wrapping the text with an end sentinel.
    wrapped = concat(lit(f'{{"{_WRAPPER}":['), text, lit(f',{{"{_END_MARK}":true}}]}}'))
    field_types = dict.fromkeys(values, VARIANT) | dict.fromkeys(
        arrays, ArrayType(VARIANT)
    )
    parsed = col(name)
    # A corrupt record may be a syntax error or a type mismatch. Reparse with no fields to check.
    is_complete = _is_complete(parsed) | _is_complete(
        _parse_wrapped_json(parsed[_COMPLAINT], {})
    )
    document = when(is_complete, get(parsed[_WRAPPER], 0))
    return with_column_no_pushdown(
        df, name, _parse_wrapped_json(wrapped, field_types)
    ).withColumn(name, document)


def _parse_wrapped_json(wrapped: Column, field_types: dict[str, DataType]) -> Column:
    wrapper_type = ArrayType(struct(**field_types, **{_END_MARK: BOOLEAN}))
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _COMPLAINT}
    return from_json(
        wrapped, struct(**{_WRAPPER: wrapper_type, _COMPLAINT: STRING}), options
    )


def _is_complete(parsed: Column) -> Column:
    document, sentinel = (get(parsed[_WRAPPER], i) for i in (0, 1))
    return parsed[_COMPLAINT].isNull() & document.isNotNull() & sentinel[_END_MARK]


def to_raw_record(value: Column, schema: StructType) -> Column:
    """Cast a variant to a raw record for `cast_fields`, or null if it is not an object."""
    return value.try_cast(_raw_type("", schema))


def _raw_type(name: str, data_type: DataType) -> DataType:
    """Replace numeric and ID types with variant, since a direct cast would accept "12" and true."""
    if isinstance(data_type, StructType):
        return struct(
            **{field.name: _raw_type(field.name, field.dataType) for field in data_type}
        )
    return (
        VARIANT
        if isinstance(data_type, NumericType) or name in ID_FIELDS
        else data_type
    )


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a raw record's fields to their schema types. Numeric fields accept only JSON numbers."""
    return [
        _cast_field(record[field.name], field).alias(field.name) for field in schema
    ]


def _cast_field(raw: Column, field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, StructType):
        return when(raw.isNotNull(), F.struct(*cast_fields(raw, data_type)))
    if isinstance(data_type, IntegralType):
        return _expand_scientific_notation(to_json(raw)).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return to_json(raw).try_cast(data_type)
    return (
        variant_to_string(raw) if field.name in ID_FIELDS else raw.try_cast(data_type)
    )


def variant_to_string(value: Column) -> Column:
    """Return a string variant unquoted, a whole number as digits, or otherwise compact JSON."""
    text = value.cast("string")
    may_need_expansion = text.contains(".") & ~to_json(value).startswith('"')
    return when(may_need_expansion, _expand_scientific_notation(text)).otherwise(text)


def _expand_scientific_notation(json: Column) -> Column:
    """Format a whole number parsed from scientific notation (e.g. 1.0E7) as plain digits."""
    number = when(json.endswith(".0") | json.contains("E"), json).try_cast("double")
    return when(number % 1 == 0, format_string("%.0f", number + 0.0)).otherwise(json)


def json_to_variant(json: Column) -> Column:
    """Parse valid JSON into a variant. Unlike `parse_json`, this accepts strings of any length."""
    json_array = concat(lit("["), json, lit("]"))
    return get(from_json(json_array, ArrayType(VARIANT), UNLIMITED_STRING_OPTIONS), 0)


def variant_to_map(value: Column) -> Column:
    """Cast a variant to a map of field names to variants, or null if it is not an object."""
    return value.try_cast(MapType(STRING, VARIANT))


def extract_extra_fields(value: Column, declared_fields: Collection[str]) -> Column:
    """Return the undeclared fields of a variant object as a JSON string, or null if it has none."""
    extra_fields = map_filter(
        variant_to_map(value), lambda name, _: ~name.isin(*declared_fields)
    )
    return get(array_remove(array(to_json(extra_fields)), "{}"), 0)


def merge_extra_fields(record: Column, extras_json: Column) -> Column:
    """Merge a struct and the JSON from `extract_extra_fields` back into one variant object."""
    record_json = to_json(record, {"ignoreNullFields": "false"})
    prefix = concat(left(extras_json, length(extras_json) - 1), lit(","))
    merged = json_to_variant(overlay(record_json, prefix, 1, 1))
    return when(extras_json.isNull(), to_variant_object(record)).otherwise(merged)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(lookup, outer_type), lit("number"))
