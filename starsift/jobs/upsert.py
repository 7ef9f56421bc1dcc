"""Upsert batches prepared upstream: flat review messages, sentiment scores and label scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import is_valid_label_name
from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.joins import skew_aware_join
from starsift.operators.keys import get_latest_messages
from starsift.operators.merge import MergeSpec
from starsift.operators.topics import (
    collect_label_columns,
    pivot_scores,
    with_column_name,
)
from starsift.schemas import KEY_COLUMNS, REVIEWS, SENTIMENT
from starsift.sources.catalog import open_keyed_table
from starsift.sources.staging import (
    NULL_ID,
    Staged,
    mark_rejects,
    stage_batch,
    append_null_id_rejects,
    append_rejects,
)
from starsift.sources.table import Table


def upsert_reviews(
    spark: SparkSession, *, reviews: str, messages: DataFrame
) -> JobResult:
    """Upsert each review from its latest message. Messages with a null id are quarantined."""
    require_parameters(reviews=reviews, messages=messages)
    table = open_keyed_table(spark, reviews)
    return log_job_result(
        "upsert_reviews",
        table,
        MergeSpec().into(table, stage_messages(table, messages)),
    )


def stage_messages(table: Table, messages: DataFrame) -> Staged:
    """Stage each review's latest message as a row of the reviews table."""
    return stage_batch(
        table,
        append_null_id_rejects(
            get_latest_messages(messages).select(*REVIEWS.names), messages
        ),
    )


def upsert_sentiment(
    spark: SparkSession, *, sentiment: str, batch: DataFrame
) -> JobResult:
    """Upsert sentiment scores.

    Exact duplicates are dropped. Rows with a null id, and all rows of a key with conflicting scores, are quarantined.
    """
    require_parameters(sentiment=sentiment, batch=batch)
    table = open_keyed_table(spark, sentiment)
    deduplicated = batch.select(*SENTIMENT.names).distinct()
    ambiguous_keys = (
        deduplicated.groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    error = F.when(F.col("id").isNull(), NULL_ID).when(
        F.col("variants").isNotNull(), "ambiguous_key"
    )
    flagged = mark_rejects(
        skew_aware_join(deduplicated, ambiguous_keys, KEY_COLUMNS).select(
            *SENTIMENT.names, "variants"
        ),
        error,
        SENTIMENT.names,
    )
    return log_job_result(
        "upsert_sentiment",
        table,
        MergeSpec().into(table, stage_batch(table, flagged.drop("variants"))),
    )


def upsert_topics(spark: SparkSession, *, scores: str, batch: DataFrame) -> JobResult:
    """Pivot rows of ``label`` and ``score`` and upsert them into a topic table.

    Only the columns for labels in the batch are overwritten or added; other columns keep their values.
    Rows with a null id, or whose label does not map to a valid column name, are quarantined.
    """
    require_parameters(scores=scores, batch=batch)
    table = open_keyed_table(spark, scores)
    label_scores = with_column_name(batch.select("market", "id", "label", "score"))
    error = F.when(F.col("id").isNull(), NULL_ID).when(
        ~is_valid_label_name(F.col("column_name")), "unusable_label"
    )
    pivoted = pivot_scores(
        label_scores.filter(error.isNull()),
        collect_label_columns(batch.filter("id IS NOT NULL")),
    )
    staged = stage_batch(
        table, append_rejects(pivoted, label_scores.filter(error.isNotNull()), error)
    )
    return log_job_result("upsert_topics", table, MergeSpec().into(table, staged))
