"""Helpers for comparing results regardless of row order and running SQL on the input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_and_sort(result) -> pa.Table:
    """Convert timestamps to naive UTC and sort by the non-double columns, then the doubles."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = {
        name: column for name, column in columns.items() if column.type != pa.float64()
    }
    for name, column in columns.items():
        sort_keys.setdefault(
            name, column.type == pa.float64() and column.cast(pa.float32(), safe=False)
        )
    order = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return pa.table(columns).take(order)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type == pa.float64():
            is_equal = np.isclose(
                left, right, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            is_equal = np.asarray(pc.fill_null(pc.equal(left, right), True), dtype=bool)
        mismatches = np.flatnonzero(
            ~is_equal | np.not_equal(left.is_null(), right.is_null())
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
