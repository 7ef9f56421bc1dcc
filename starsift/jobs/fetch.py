"""Paginate through the review API, or a recording of it, and land the raw responses."""

import datetime
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import utc_day
from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.joins import skew_aware_join
from starsift.operators.marks import plan_load
from starsift.reports.fetches import compute_fetch_metrics
from starsift.schemas import DATED_PAGES, PAGES, PRODUCTS, REVIEWS
from starsift.session import materialize
from starsift.sources.api import PageClient, request_pages
from starsift.sources.catalog import open_keyed_table, open_table
from starsift.sources.pages import deduplicate_pages


def fetch_pages(
    spark: SparkSession,
    *,
    pages: str,
    reviews: str,
    products: DataFrame,
    today: datetime.date | str,
    connect: Callable[[], PageClient],
    lookback_days: int = 1,
    per_product: bool = False,
    connections: int | None = None,
    look_ahead: int = 0,
    wave_pages: int = 1_000,
) -> JobResult:
    """Fetch each product's pages from its start day until one is empty or bad, and append all responses to ``pages``.

    Start days are derived from the table at ``reviews``. Products are distributed across ``connections`` tasks.
    ``look_ahead`` extra pages are prefetched, so at most that many are requested past the last page. Responses are
    materialized every ``wave_pages`` pages per product, which bounds what is refetched after an executor is lost.
    """
    require_parameters(pages=pages, connect=connect)
    pending_fetches = _plan_fetches(
        spark, reviews, products, today, lookback_days, per_product
    )
    batches = []
    while not batches or not pending_fetches.isEmpty():
        page_numbers = range(
            len(batches) * wave_pages + 1, (len(batches) + 1) * wave_pages + 1
        )
        repartitioned = pending_fetches.repartition(
            connections or spark.sparkContext.defaultParallelism
        )
        batches.append(
            materialize(
                request_pages(repartitioned, connect, page_numbers, look_ahead),
                "replies",
            )
        )
        fetch_status = (
            batches[-1]
            .groupBy(*pending_fetches.columns)
            .agg(F.bool_and("has_reviews").alias("goes_on"))
        )
        pending_fetches = fetch_status.filter("goes_on").drop("goes_on")
    return _append_pages(spark, pages, reduce(DataFrame.union, batches))


def fetch_recorded_pages(
    spark: SparkSession,
    *,
    pages: str,
    reviews: str,
    products: DataFrame,
    today: datetime.date | str,
    recording: DataFrame,
    lookback_days: int = 1,
    per_product: bool = False,
) -> JobResult:
    """Like :func:`fetch_pages`, but replay responses from a ``recording`` of the API, such as a proxy log.

    Requests without a start day are recorded under ``none``. Unrecorded requests are treated as empty pages.
    """
    require_parameters(pages=pages, recording=recording)
    fetches = materialize(
        _plan_fetches(spark, reviews, products, today, lookback_days, per_product),
        "fetches",
    )
    requests = fetches.withColumn(
        "start_day", F.expr("coalesce(string(start_day), 'none')")
    )
    responses = materialize(
        deduplicate_pages(recording.join(requests, [*PRODUCTS.names, "start_day"])),
        "replies",
    )
    metrics = compute_fetch_metrics(responses).select(
        "fetch_id", "pages_read", "stop_reason"
    )
    last_pages = fetches.join(metrics, "fetch_id", "left").withColumn(
        "last_page", F.expr("int(coalesce(pages_read, 0) + 1)")
    )
    last_pages = materialize(last_pages, "ends")

    recorded = skew_aware_join(
        responses, last_pages.select("fetch_id", "last_page"), ["fetch_id"]
    ).filter("page BETWEEN 1 AND last_page")
    unrecorded = last_pages.filter(
        "coalesce(stop_reason, 'missing') = 'missing'"
    ).withColumns(
        {
            "page": F.col("last_page"),
            "status": F.lit(200),
            "body": F.lit('{"reviews": []}'),
        }
    )
    timestamped = (
        df.withColumn("fetched_at", F.now()).select(*PAGES.names)
        for df in (recorded, unrecorded)
    )
    return _append_pages(spark, pages, reduce(DataFrame.union, timestamped))


def _plan_fetches(
    spark: SparkSession,
    reviews: str,
    products: DataFrame,
    today: datetime.date | str,
    lookback_days: int,
    per_product: bool,
) -> DataFrame:
    require_parameters(reviews=reviews, products=products, today=today)
    existing_df = open_keyed_table(spark, reviews).read_or_empty(REVIEWS)
    tracked_products = products.select(*PRODUCTS.names).distinct()
    plan = plan_load(
        existing_df,
        tracked_products,
        today,
        lookback_days=lookback_days,
        per_product=per_product,
    )
    fetch_id = F.xxhash64(*PRODUCTS.names, F.lit(datetime.datetime.now(datetime.UTC)))
    return plan.select(fetch_id.alias("fetch_id"), *PRODUCTS.names, "start_day")


def _append_pages(spark: SparkSession, pages: str, responses: DataFrame) -> JobResult:
    table = open_table(spark, pages)
    dated_pages = responses.withColumn("fetch_day", utc_day("fetched_at"))
    return log_job_result(
        "fetch_pages", table, table.append(dated_pages.select(*DATED_PAGES.names))
    )
