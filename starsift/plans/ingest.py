"""Queries that fetch, inspect and ingest raw API pages."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import review_day
from starsift.jobs import fetch, ingest
from starsift.operators.marks import get_high_water_marks, plan_load
from starsift.operators.paging import filter_loadable_pages
from starsift.operators.sizes import repartition_small_input
from starsift.reports.fetches import (
    estimate_distinct_fetched_reviews,
    compute_fetch_metrics,
    find_products_to_refetch,
)
from starsift.schemas import PRODUCTS, REVIEWS
from starsift.sources.dataset import Dataset
from starsift.sources.pages import deduplicate_pages, extract_page_records

TODAY = datetime.date(2025, 1, 19)


def fetch_review_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page through the recorded API from each tracked product's start day and return the stored responses."""
    data = Dataset(spark, folder)
    result = fetch.fetch_recorded_pages(
        spark,
        pages=data.output("pages"),
        reviews=data.location("reviews"),
        products=data.read("tracked_products"),
        today=TODAY,
        recording=data.read("api_replies"),
    )
    # Exclude the fetch id and timestamp, which vary between runs.
    return result.rows().select("market", "product_id", "page", "status", "body")


def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews table after an incremental load from one day before each market's high-water mark."""
    data = Dataset(spark, folder)
    return ingest.ingest_reviews(
        spark,
        reviews=data.working_copy("reviews"),
        today=TODAY,
        **_get_ingest_inputs(data)
    ).rows()


def ingest_reviews_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews table after a load with per-product high-water marks, which backfills new products."""
    data = Dataset(spark, folder)
    reviews = data.working_copy("reviews")
    return ingest.ingest_reviews(
        spark,
        reviews=reviews,
        today=TODAY,
        per_product=True,
        **_get_ingest_inputs(data)
    ).rows()


def backfill_reviews_redacted(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new reviews table from all raw pages, redacting personal data before anything is written."""
    data = Dataset(spark, folder)
    reviews = data.output("reviews")
    return ingest.ingest_reviews(
        spark, reviews=reviews, today=TODAY, redact=True, **_get_ingest_inputs(data)
    ).rows()


def ingest_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews table after replaying one load per day of raw pages."""
    data = Dataset(spark, folder)
    return ingest.catch_up(
        spark, reviews=data.working_copy("reviews"), **_get_ingest_inputs(data)
    ).rows()


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum date string per market."""
    return get_high_water_marks(Dataset(spark, folder).read("reviews"))


def lookback_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next load's start day for each tracked product, with the product's own high-water mark."""
    data = Dataset(spark, folder)
    reviews = data.read("reviews")
    product_marks = get_high_water_marks(reviews, PRODUCTS.names).withColumnRenamed(
        "mark", "product_mark"
    )
    return plan_load(reviews, data.read("tracked_products"), TODAY).join(
        product_marks, PRODUCTS.names, "left"
    )


def review_page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadable pages: those before each fetch's first missing, failed, malformed or empty page."""
    pages = Dataset(spark, folder).read("review_pages")
    return deduplicate_pages(filter_loadable_pages(pages, compute_fetch_metrics(pages)))


def review_json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all parseable pages into typed records, with their source page and position."""
    records = extract_page_records(
        deduplicate_pages(Dataset(spark, folder).read("review_pages"))
    )
    return records.select(
        "fetch_id", "page", "pos", *REVIEWS.names, review_day().alias("review_day")
    )


def review_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project raw page records onto the reviews schema without deduplicating."""
    return extract_page_records(
        repartition_small_input(Dataset(spark, folder).read("review_pages"))
    ).select(*REVIEWS.names)


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loadable page count, record count and stop reason for each fetch."""
    return compute_fetch_metrics(Dataset(spark, folder).read("review_pages"))


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tracked products that were never fetched or whose latest fetch was incomplete."""
    return find_products_to_refetch(
        *Dataset(spark, folder).tables("review_pages", "tracked_products")
    )


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write page and record validation errors to a quarantine table and return them."""
    data = Dataset(spark, folder)
    result = ingest.quarantine_faults(
        spark, pages=data.location("review_pages"), output=data.output("faults")
    )
    return result.rows().drop("raw")


def approx_distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct review count per market and day across overlapping fetches."""
    return estimate_distinct_fetched_reviews(
        Dataset(spark, folder).read("review_pages")
    )


def _get_ingest_inputs(data: Dataset) -> dict:
    return {
        "pages": data.location("review_pages"),
        "products": data.read("tracked_products"),
    }
