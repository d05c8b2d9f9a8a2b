"""Reports and chart data built from the gold table. All gold rows are weighted equally."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    floor,
    grouping_id,
    inline,
    least,
    lit,
    posexplode,
    regr_slope,
    regr_sxx,
    regr_sxy,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from roadair.functions import times
from roadair.functions.numeric import STDDEV_TOLERANCE, clamp, pearson, has_variance
from roadair.operators.frames import split_into_overlapping_blocks, fill_missing_keys
from roadair.operators.quantiles import (
    approximate_quantiles,
    quantile_bracket_bounds,
    quantiles_in_brackets,
)
from roadair.schemas import CELL_HOUR_KEY
from roadair.session import create_small_dataframe

NUMERIC_COLUMNS = (
    "hour",
    "avg_aqi",
    "avg_pm25",
    "max_aqi",
    "sensor_readings",
    "avg_speed_kmph",
    "avg_congestion_index",
    "traffic_samples",
)
CORRELATED_COLUMNS = (
    "avg_aqi",
    "avg_pm25",
    "avg_speed_kmph",
    "avg_congestion_index",
    "hour",
)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _rounded_mean(name: str, scale: int) -> Column:
    """Return the rounded mean, removing floating-point error first so exact halves round up."""
    return F.round(F.round(avg(name), 10), scale)


def gold_preview(gold: DataFrame, rows: int = 20) -> DataFrame:
    """Return the first rows, ordered by cell, date and hour."""
    return gold.orderBy(*CELL_HOUR_KEY).limit(rows)


def rush_hour_comparison(gold: DataFrame) -> DataFrame:
    """Is the air worse at rush hour? Mean AQI and congestion in and outside it."""
    return gold.groupBy("is_rush_hour").agg(
        _rounded_mean("avg_aqi", 1).alias("mean_aqi"),
        _rounded_mean("avg_congestion_index", 3).alias("mean_congestion"),
    )


def rush_hour_labelled(gold: DataFrame) -> DataFrame:
    """Compute mean AQI for rush and non-rush hours, labelled for a bar chart."""
    label = when(col("is_rush_hour"), "Rush Hour").otherwise("Non-Rush Hour")
    return gold.groupBy(label.alias("label")).agg(avg("avg_aqi").alias("avg_aqi"))


def hourly_profile(gold: DataFrame) -> DataFrame:
    """Compute mean AQI and congestion by hour of day."""
    means = [avg(name).alias(name) for name in ("avg_aqi", "avg_congestion_index")]
    return gold.groupBy("hour").agg(*means).orderBy("hour")


def worst_pollution_hours(gold: DataFrame) -> DataFrame:
    """Rank the hours of the day by mean AQI, highest first."""
    hourly_aqi = gold.groupBy("hour").agg(_rounded_mean("avg_aqi", 1).alias("avg_aqi"))
    rank_window = Window.orderBy(desc("avg_aqi"), "hour")
    return hourly_aqi.withColumn("position", row_number().over(rank_window))


def worst_cells_per_day(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` cells by mean AQI. Ranking shuffles only each task's top rows."""
    daily_stats = gold.groupBy("date_key", "station_id").agg(
        count("*").alias("hours"),
        avg("avg_aqi").alias("mean_aqi"),
        avg("avg_congestion_index").alias("mean_congestion"),
    )
    rank_window = Window.partitionBy("date_key").orderBy(
        F.round("mean_aqi", 6).desc(), "station_id"
    )
    return (
        daily_stats.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "date_key", "position", "station_id", "hours", "mean_aqi", "mean_congestion"
        )
    )


def describe(
    gold: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, exact: bool = True
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles for each column.

    Exact quartiles are interpolated and scan `gold` twice, so pass a materialized table. The
    bracket bounds from the first pass are inlined as literals in the second, so only counts are
    shuffled. Approximate quartiles need a single pass.
    """
    value = col("value")
    numeric_df = gold.select(*(col(name).cast("double") for name in columns))
    unpivoted = numeric_df.unpivot([], list(columns), "column_name", "value").filter(
        value.isNotNull()
    )

    def summarize_column(name: str) -> Column:
        column = col(name)
        bounds = quantile_bracket_bounds(column, QUARTILES).alias("edges")
        return struct(
            lit(name).alias("column_name"),
            count(column).alias("value_count"),
            avg(column).alias("mean"),
            stddev_samp(column).alias("std"),
            F.min(column).alias("minimum"),
            *([bounds] if exact else approximate_quantiles(column, QUARTILES)),
            F.max(column).alias("maximum"),
        )

    summary = numeric_df.agg(inline(array(*map(summarize_column, columns))))
    if not exact:
        return summary
    summary_rows = summary.collect()

    def build_literal_lookup(field: str) -> Column:
        name = col("column_name")
        cases = (when(name == row.column_name, lit(row[field])) for row in summary_rows)
        return coalesce(*cases).cast(summary.schema[field].dataType.simpleString())

    bracketed = unpivoted.withColumns(
        {
            "rows": build_literal_lookup("value_count"),
            "edges": build_literal_lookup("edges"),
        }
    )
    quartiles = quantiles_in_brackets(bracketed, ["column_name"], "value", QUARTILES)
    return (
        create_small_dataframe(gold.sparkSession, summary_rows, summary.schema)
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            "value_count",
            "mean",
            "std",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def correlation_matrix(
    gold: DataFrame,
    columns: Sequence[str] = CORRELATED_COLUMNS,
    null_free: bool = False,
) -> DataFrame:
    """Compute Pearson correlations in a single pass, one row per ordered pair of columns.

    Nulls are excluded pairwise, so each pair needs its own standard deviations. For `null_free`
    input such as the gold table, pairs share them, which keeps the aggregate small enough for
    code generation.
    """

    def compute_correlation(a: Column, b: Column) -> Column:
        if not null_free:
            return pearson(a, b)
        ratio = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return when(has_variance(a) & has_variance(b), clamp(ratio, -1.0, 1.0))

    correlations = {
        frozenset([name]): when(has_variance(col(name)), 1.0) for name in columns
    }
    for pair in combinations(columns, 2):
        correlations[frozenset(pair)] = compute_correlation(*map(col, pair))
    pairs = list(product(columns, repeat=2))
    matrix = gold.agg(
        array(*(correlations[frozenset(pair)] for pair in pairs)).alias("matrix")
    )
    names = lit(list(columns))
    flat_index = col("place")
    return matrix.select(posexplode("matrix").alias("place", "correlation")).select(
        names[floor(flat_index / len(columns))].alias("column_a"),
        names[flat_index % len(columns)].alias("column_b"),
        "correlation",
    )


def congestion_aqi_density(gold: DataFrame) -> DataFrame:
    """Count rows in 2D bins (0.05 congestion by 10 AQI) for a scatter chart of bounded size."""

    def get_bin_index(name: str, width: str, num_bins: int) -> Column:
        # Use decimals so boundary values fall in the upper bin; with doubles, 0.15 / 0.05 < 3.
        last_bin_start = float(Decimal(width) * (num_bins - 1))
        value = least(col(name), lit(last_bin_start)).cast("decimal(12, 6)")
        return floor(value / lit(Decimal(width))).cast("int")

    return gold.groupBy(
        "is_rush_hour",
        get_bin_index("avg_congestion_index", "0.05", 20).alias("congestion_bin"),
        get_bin_index("avg_aqi", "10", 30).alias("aqi_bin"),
    ).agg(count("*").alias("points"))


def scatter_sample(gold: DataFrame, size: int = 500, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of `size` rows each from rush and non-rush hours.

    Selects the rows with the lowest key hashes. For sizes up to 1,000, each task applies the
    limit locally before the shuffle.
    """
    hash_window = Window.partitionBy("is_rush_hour").orderBy(
        xxhash64(lit(seed), *CELL_HOUR_KEY), *CELL_HOUR_KEY
    )
    return (
        gold.withColumn("drawn", row_number().over(hash_window))
        .filter(col("drawn") <= size)
        .select(*CELL_HOUR_KEY, "is_rush_hour", "avg_congestion_index", "avg_aqi")
    )


def cell_traffic_effect(gold: DataFrame) -> DataFrame:
    """Compute each cell's AQI-congestion correlation, regression slope and rush-hour uplift."""
    aqi = col("avg_aqi")
    congestion = col("avg_congestion_index")
    is_rush = col("is_rush_hour")
    cell_stats = gold.groupBy("station_id").agg(
        count("*").alias("hours"),
        pearson(congestion, aqi).alias("correlation"),
        when(has_variance(congestion), regr_slope(aqi, congestion)).alias("slope"),
        avg(when(is_rush, aqi)).alias("rush_aqi"),
        avg(when(~is_rush, aqi)).alias("other_aqi"),
    )
    return cell_stats.withColumn("rush_uplift", col("rush_aqi") - col("other_aqi"))


def controlled_congestion_effect(gold: DataFrame) -> DataFrame:
    """Regress AQI on congestion with and without fixed effects, one slope per `control`.

    Location and time of day are confounders, so the uncontrolled slope overstates the effect of
    traffic. Each control compares rows only within the same cell, the same hour, or both.
    Within-group sums are computed in one pass and then pooled.
    """
    aqi = col("avg_aqi")
    congestion = col("avg_congestion_index")
    controls = lit(["cell_and_hour", "cell", "hour", "none"])
    group_stats = gold.cube("station_id", "hour").agg(
        controls[grouping_id().cast("int")].alias("control"),
        count("*").alias("hours"),
        regr_sxx(aqi, congestion).alias("spread"),
        regr_sxy(aqi, congestion).alias("shared"),
    )
    has_pooled_variance = sqrt(F.sum("spread") / F.sum("hours")) >= STDDEV_TOLERANCE
    return group_stats.groupBy("control").agg(
        count("*").alias("groups"),
        F.sum("hours").alias("hours"),
        when(has_pooled_variance, try_divide(F.sum("shared"), F.sum("spread"))).alias(
            "slope"
        ),
    )


def lagged_correlation(
    air_hourly: DataFrame, traffic_silver: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Correlate congestion with the same cell's AQI `lag_hours` later, for each lag.

    The feeds are joined on short overlapping blocks of hours, so each air row is shuffled twice
    regardless of the number of lags.
    """
    block_hours = max(1, 2 * max_lag)
    air = split_into_overlapping_blocks(
        air_hourly.select(
            "station_id", "avg_aqi", times.clock_hour_from_keys().alias("air_hour")
        ),
        col("air_hour"),
        block_hours,
        look_back=max_lag,
        look_ahead=max_lag,
    )
    traffic = traffic_silver.filter(col("hour").between(0, 23)).select(
        "station_id",
        "congestion_index",
        times.clock_hour_from_keys().alias("traffic_hour"),
        floor(times.clock_hour_from_keys() / block_hours).alias("block"),
    )
    lag = (col("air_hour") - col("traffic_hour")).cast("int")
    lag_stats = (
        traffic.join(air, ["station_id", "block"])
        .filter(F.abs(lag) <= max_lag)
        .groupBy(lag.alias("lag_hours"))
        .agg(
            count("*").alias("pairs"),
            pearson(col("congestion_index"), col("avg_aqi")).alias("correlation"),
        )
    )
    return fill_missing_keys(
        lag_stats, "lag_hours", range(-max_lag, max_lag + 1), zero=["pairs"]
    )
