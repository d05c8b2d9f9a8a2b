"""Check that `assert_same_rows`, which most tests rely on, detects mismatches."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.rows import NAN

ROWS = {"key": ["a", "b", None], "value": [1.0, NAN, None]}


def test_ignores_row_order_and_floating_point_error():
    shuffled = {"key": [None, "b", "a"], "value": [None, NAN, 1 + 1e-13]}
    assert_same_rows(pa.table(ROWS), pa.table(shuffled))


@pytest.mark.parametrize(
    "change",
    [
        {"value": [1.000001, NAN, None]},
        {"value": [1.0, None, None]},
        {"key": ["a", "b", "c"]},
        {"key": ["a", "B", None]},
        {"key": ["a", "b"], "value": [1.0, NAN]},
        {"extra": [1, 2, 3]},
    ],
)
def test_fails_on_value_row_count_or_column_mismatch(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(ROWS | change))
