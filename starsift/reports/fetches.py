"""Reports on the volume and completeness of fetches from the review API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import utc_day
from starsift.operators.keys import max_row_per_key
from starsift.operators.paging import summarize_fetches
from starsift.operators.pairing import aggregate_by
from starsift.operators.sizes import repartition_small_input
from starsift.schemas import PRODUCTS
from starsift.sources.pages import (
    EMPTY,
    deduplicate_pages,
    parse_pages,
    extract_record_ids,
)

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_fetch_metrics(pages: DataFrame) -> DataFrame:
    """Return the pages and records read, the stop reason and the number of skipped landed pages per fetch."""
    return summarize_fetches(
        parse_pages(repartition_small_input(pages)).withColumn(
            "record_count", F.array_size("records")
        )
    )


def find_products_to_refetch(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Return tracked products that were never fetched or whose latest fetch is incomplete, with the first unread page.

    Other products advance the market's watermark, so the unread reviews are lost unless refetched soon.
    """
    start_times = aggregate_by(pages, ["fetch_id"], "min(fetched_at) AS started_at")
    latest = max_row_per_key(
        compute_fetch_metrics(pages).join(start_times, "fetch_id"),
        PRODUCTS.names,
        ["started_at", "fetch_id"],
    )
    return (
        products.join(latest, PRODUCTS.names, "left")
        .filter(~F.col("stop_reason").eqNullSafe(EMPTY))
        .selectExpr(
            *PRODUCTS.names,
            "fetch_id",
            "coalesce(stop_reason, 'never_fetched') AS reason",
            "coalesce(pages_read, 0) + 1 AS first_unread_page",
        )
    )


def estimate_distinct_fetched_reviews(pages: DataFrame) -> DataFrame:
    """Count records and estimate distinct reviews per market and UTC day. Market totals have a null day."""
    hashed_ids = parse_pages(repartition_small_input(pages)).select(
        "fetch_id",
        "page",
        "market",
        utc_day("fetched_at").alias("fetch_day"),
        F.transform(
            extract_record_ids(F.col("records")),
            lambda review_id: F.xxhash64(review_id),
        ).alias("ids"),
    )
    daily_sketches = aggregate_by(
        deduplicate_pages(hashed_ids).selectExpr(
            "market", "fetch_day", "explode(ids) AS id"
        ),
        ["market", "fetch_day"],
        "count(*) AS records",
        f"hll_sketch_agg(id, {_SKETCH_BITS}) AS sketch",
    )
    return daily_sketches.groupingSets(
        [["market", "fetch_day"], ["market"]], "market", "fetch_day"
    ).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_reviews"),
    )
