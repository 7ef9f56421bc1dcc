"""Queries that read, filter, export and redact the stored reviews."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import maintenance
from starsift.operators import filters
from starsift.operators.privacy import count_personal_data
from starsift.operators.sizes import repartition_small_input
from starsift.sources.dataset import Dataset


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews table with its declared schema."""
    return Dataset(spark, folder).read("reviews")


def product_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews of tracked products."""
    data = Dataset(spark, folder)
    return filters.filter_tracked_products(
        data.read("reviews"), data.read("tracked_products")
    )


def start_date_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews dated on or after 2025-01-11."""
    return filters.filter_from_day(
        table_scan(spark, folder), datetime.date(2025, 1, 11)
    )


def isoweek_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews from ISO week 1 of any year."""
    return filters.filter_iso_week(table_scan(spark, folder), 1)


def day_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews dated 2024-12-30."""
    return filters.filter_on_day(table_scan(spark, folder), datetime.date(2024, 12, 30))


def review_day(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the day, ISO year and ISO week from each review's date string."""
    dated_df = filters.with_calendar(table_scan(spark, folder))
    return dated_df.select("market", "id", "date", "review_day", "iso_year", "iso_week")


def export_week_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Export all reviews by week, then read back week 1 of 2025 for tracked products."""
    data = Dataset(spark, folder)
    export_location = data.output("reviews_by_week")
    maintenance.export_by_week(
        spark, reviews=data.location("reviews"), output=export_location
    )
    return filters.filter_tracked_products(
        maintenance.read_week(spark, export_location, 2025, 1),
        data.read("tracked_products"),
    )


def pii_redact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the reviews with email addresses, phone numbers, card numbers and IP addresses redacted."""
    data = Dataset(spark, folder)
    return maintenance.redact_reviews(
        spark, reviews=data.location("reviews"), output=data.output("redacted")
    ).rows()


def pii_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count PII matches in the reviews by market, column and PII type."""
    return count_personal_data(repartition_small_input(table_scan(spark, folder)))
