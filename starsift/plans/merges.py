"""Queries that stage and merge batches into the keyed tables, or repair those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import maintenance, upsert
from starsift.operators.topics import build_label_report, pivot_scores, with_column_name
from starsift.reports.coverage import audit_keys
from starsift.reports.feed import preview_merge
from starsift.schemas import COMPLAINTS, NEEDS, build_score_schema
from starsift.sources.dataset import KEYED_TABLES, Dataset
from starsift.sources.table import Table


def upsert_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest message for each review and return the reviews table."""
    data = Dataset(spark, folder)
    messages_df = data.read("review_messages")
    return upsert.upsert_reviews(
        spark, reviews=data.working_copy("reviews"), messages=messages_df
    ).rows()


def upsert_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged scores and return the sentiment table."""
    data = Dataset(spark, folder)
    batch_df = data.read("staging_sentiment")
    return upsert.upsert_sentiment(
        spark, sentiment=data.working_copy("review_sentiment"), batch=batch_df
    ).rows()


def upsert_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged label scores and return the complaints table, including the two new topic columns."""
    data = Dataset(spark, folder)
    batch_df = _read_staged_labels(data, "complaints")
    result = upsert.upsert_topics(
        spark, scores=data.working_copy("review_complaints"), batch=batch_df
    )
    return result.rows(build_score_schema([*COMPLAINTS, "app_crash", "gift_card"]))


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the reviews staging table with the latest message per review and return it without merging."""
    data = Dataset(spark, folder)
    table = Table(spark, data.working_copy("reviews"))
    upsert.stage_messages(table, data.read("review_messages"))
    return table.staging.read()


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the reviews table with a date-sorted copy while reading from it, and return the result."""
    return maintenance.compact(
        spark, location=Dataset(spark, folder).working_copy("reviews"), sort_by=["date"]
    ).rows()


def topic_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the staged need scores to one row per review and one column per need."""
    batch_df = _read_staged_labels(Dataset(spark, folder), "needs").filter(
        "id IS NOT NULL"
    )
    return pivot_scores(with_column_name(batch_df), NEEDS)


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Map the staged labels to column names, flagging unusable labels and name collisions."""
    return build_label_report(Dataset(spark, folder).read("staging_topics"))


def dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the reviews table and return each review with its original row count."""
    result = maintenance.deduplicate_reviews(
        spark, reviews=Dataset(spark, folder).working_copy("reviews")
    )
    return result.rows(result.table.staging.read().schema)


def merge_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the field-level changes that merging the messages would make to each review."""
    return preview_merge(*Dataset(spark, folder).tables("reviews", "review_messages"))


def key_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned IDs in the four keyed tables."""
    data = Dataset(spark, folder)
    return audit_keys({name: data.read(name) for name in KEYED_TABLES})


def _read_staged_labels(data: Dataset, topic_table: str) -> DataFrame:
    return data.read("staging_topics").filter(F.col("topic_table") == topic_table)
