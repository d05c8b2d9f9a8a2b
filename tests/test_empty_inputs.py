"""Check that on empty input, fixed-size results keep their row counts and training succeeds."""

import pytest

from roadair.queries.index import all_queries
from tests.rows import INPUT_SCHEMAS, values, write_inputs

EMPTY_INPUT_ROW_COUNTS = {
    "row_audit": 9,
    "gold_analysis": 7,
    "describe_gold_approx": 8,
    "lagged_correlation": 13,
    "daily_distinct_counts_approx": 1,
    "train_aqi_model": 1,
    "model_cross_validation": 20,
    "model_drift_check": 7,
    "describe_gold": 8,
    "correlation_matrix": 25,
    "collect_to_catalog": 0,
    "refresh_with_provider_fields": 0,
    "landing_archive": 0,
    "landed_record_counts": 0,
    "sensor_history": 0,
    "hourly_gap_fill": 0,
    "stream_sensor_uptime": 0,
    "landing_json_sink": 0,
    "silver_with_inferred_fields": 0,
    "nearest_segment": 0,
    "gold_without_faults": 0,
    "congested_corridors": 0,
    "robust_aqi_regression": 0,
    "polluted_hour_classifier": 0,
    "nonlinear_aqi_model": 0,
    "cell_profile_clusters": 0,
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_inputs(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )


@pytest.mark.parametrize(("name", "rows"), EMPTY_INPUT_ROW_COUNTS.items())
def test_empty_input_returns_expected_row_count(spark, empty_tables, name, rows):
    result_df = all_queries()[name](spark, empty_tables)
    actual_rows = values(result_df)
    assert len(actual_rows) == rows
    for col_index, (_, dtype) in enumerate(result_df.dtypes):
        assert dtype != "bigint" or all(
            row[col_index] is not None for row in actual_rows
        )
