"""Decode captured provider responses into typed rows, using each request's latest attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    unix_seconds,
    when,
    zip_with,
)

from roadair.functions import times
from roadair.functions.numeric import normalise_negative_zero
from roadair.operators import decoding
from roadair.operators.frames import (
    keep_greatest,
    with_column_no_pushdown,
    with_running_total,
)
from roadair.schemas import (
    AIR_RECORD,
    EXTRAS,
    FLOW,
    MEASUREMENT,
    RUN_KEY,
    TRAFFIC_RECORD,
)

# A fetch is the paginated request for one location in one run.
FETCH_KEY = [*RUN_KEY, "location_id"]
PAGES_PER_BLOCK = 64

DAILY_REQUEST_QUOTA = 2_500

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_NOT_FOUND = 404


def _get_latest_responses(
    responses: DataFrame, request_key: list[str], **json_fields: list[str]
) -> DataFrame:
    """Keep the latest response per request, parsing `json_fields` into `answer` on success."""
    latest = keep_greatest(responses, request_key, ["response_id"])
    body = when(col("status") == HTTP_OK, col("body"))
    return decoding.with_json_object(latest, "answer", body, **json_fields)


def decode_flow_responses(responses: DataFrame) -> DataFrame:
    """Decode the flow fields and `extras` for each point with a road, dropping failed requests."""
    point_key = [*RUN_KEY, "lat", "lon"]
    responses = responses.withColumns(
        {axis: normalise_negative_zero(col(axis)) for axis in ("lat", "lon")}
    )
    latest = _get_latest_responses(responses, point_key, values=["flowSegmentData"])
    flow = col("answer.flowSegmentData")
    extras = decoding.extract_extra_fields(flow, TRAFFIC_RECORD.names).alias(EXTRAS)
    return (
        with_column_no_pushdown(latest, "flow", decoding.to_raw_record(flow, FLOW))
        .filter(col("flow").isNotNull())
        .select(*point_key, *decoding.cast_fields(col("flow"), FLOW), extras)
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Decode each captured page into a row with typed `results` and a `state`.

    The state is 'broken' for a failed request or a body that is not a JSON object, 'full' if
    another page is expected, and 'last' otherwise.
    """
    elements = col("answer.results")
    results = zip_with(
        transform(
            elements, lambda element: decoding.to_raw_record(element, MEASUREMENT)
        ),
        transform(
            elements,
            lambda element: decoding.extract_extra_fields(element, AIR_RECORD.names),
        ),
        lambda raw, extras: struct(
            *decoding.cast_fields(raw, MEASUREMENT), extras.alias(EXTRAS)
        ),
    )
    state = (
        when(col("answer").isNull(), "broken")
        .when(array_size("results") >= greatest("page_limit", lit(1)), "full")
        .otherwise("last")
    )
    latest = _get_latest_responses(responses, [*FETCH_KEY, "page"], arrays=["results"])
    pages = with_column_no_pushdown(latest, "results", results)
    return pages.select(*FETCH_KEY, "page", state.alias("state"), "results")


def summarize_fetches(pages: DataFrame) -> DataFrame:
    """Summarize each fetch with its `last_page` and its `failed` and `has_results` flags.

    Pagination ends at the first non-full page, which must be a captured page, page 1 or the page
    after a full one. Two aggregations find it without sorting a whole fetch in a single task.
    """
    page = col("page").cast("long")
    expected_pages = [lit(1), when(col("state") == "full", page + 1)]
    candidates = [
        struct(page, "state", array_size("results") > 0),
        *(struct(page_number, lit(None), lit(False)) for page_number in expected_pages),
    ]
    schema = "struct<page: long, state: string, filled: boolean>"
    return (
        pages.select(
            *FETCH_KEY,
            inline(array(*(candidate.cast(schema) for candidate in candidates))),
        )
        .filter(col("page") >= 1)
        .groupBy(*FETCH_KEY, "page")
        .agg(
            coalesce(F.max("state"), lit("missing")).alias("state"),
            (count_if("filled") > 0).alias("filled"),
        )
        .filter(col("state") != "full")
        .groupBy(*FETCH_KEY)
        .agg(
            F.min("page").alias("last_page"),
            min_by("state", "page").alias("last_state"),
            ((F.min("page") > 1) | min_by("filled", "page")).alias("has_results"),
        )
        .withColumn("failed", col("last_state") != "last")
    )


def get_successful_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pages of successful `fetches`, with the columns of both inputs.

    The join key includes a page block so that large fetches are split across tasks.
    """
    block_index = explode(sequence(lit(0), floor(col("last_page") / PAGES_PER_BLOCK)))
    blocks = fetches.filter(~col("failed")).withColumn("block", block_index)
    # Spark underestimates the size of decoded pages and may broadcast them without this hint.
    return (
        pages.withColumn("block", floor(col("page") / PAGES_PER_BLOCK))
        .join(blocks.hint("shuffle_hash"), [*FETCH_KEY, "block"])
        .filter(col("page").between(1, col("last_page")))
        .drop("block")
    )


def explode_page_results(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per result, with its `position` on the page."""
    exploded = pages.select(
        *FETCH_KEY, "page", posexplode("results").alias("position", "result")
    )
    return exploded.select(*FETCH_KEY, "page", "position", "result.*").drop(EXTRAS)


def quota_usage(
    responses: DataFrame, allowance: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Count requests by outcome per area and UTC day, and find the first run over the quota."""
    area_day_key = ["area_id", "date_key"]
    statuses = {
        "answered": HTTP_OK,
        "no_road": HTTP_NOT_FOUND,
        "refused": HTTP_FORBIDDEN,
    }
    runs = responses.groupBy(*RUN_KEY).agg(
        times.utc_date(col("run_at")).alias("date_key"),
        count("*").alias("requests"),
        *(
            count_if(col("status") == code).alias(name)
            for name, code in statuses.items()
        ),
    )
    minute = floor(unix_seconds("run_at") / 60)
    return (
        with_running_total(runs, "requests", area_day_key, order="run_at", block=minute)
        .groupBy(*area_day_key)
        .agg(
            count("*").alias("runs"),
            *(F.sum(name).alias(name) for name in ("requests", *statuses)),
            F.sum(col("requests") - sum(map(col, statuses))).alias("failed"),
            F.min(when(col("running_total") > allowance, col("run_at"))).alias(
                "exceeded_at"
            ),
        )
    )


def probe_yield(
    grid: DataFrame, responses: DataFrame, min_not_found: int = 3
) -> DataFrame:
    """Count request outcomes per grid point and flag `roadless` points that can be skipped.

    A point is roadless if it has at least `min_not_found` HTTP 404 responses and no HTTP 200.
    """
    point_key = ["area_id", "lat", "lon"]
    request_counts = responses.groupBy(*point_key).agg(
        count("*").alias("requests"),
        count_if(col("status") == HTTP_OK).alias("answered"),
        count_if(col("status") == HTTP_NOT_FOUND).alias("no_road"),
    )
    count_columns = ["requests", "answered", "no_road"]
    is_roadless = (col("answered") == 0) & (col("no_road") >= min_not_found)
    return (
        grid.join(request_counts, point_key, "left")
        .fillna(0, subset=count_columns)
        .select(*grid.columns, *count_columns, is_roadless.alias("roadless"))
    )
