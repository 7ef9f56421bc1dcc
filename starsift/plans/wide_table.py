"""Queries that build, refresh, publish and purge the wide table."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import daily
from starsift.jobs.erase import erase_deleted
from starsift.jobs.maintenance import redact_named_table
from starsift.jobs.upsert import upsert_reviews
from starsift.jobs.wide_table import (
    ReviewTables,
    build_wide_table,
    find_hot_keys,
    refresh_wide_table,
)
from starsift.operators.joins import join_on_key
from starsift.operators.wide import collect_countries, select_wide_columns
from starsift.plans.ingest import TODAY
from starsift.plans.scoring import build_lexicon_scorer
from starsift.scoring.overlap import score_word_overlap
from starsift.session import materialize
from starsift.sources.catalog import CATALOG_PREFIX, create_database, open_table
from starsift.sources.dataset import KEYED_TABLES, Dataset


def build_obt(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide table of reviews and scores for all listed countries, then read it back."""
    return build_wide_table(spark, **_get_publish_args(Dataset(spark, folder))).rows()


def refresh_obt_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table, refresh it incrementally from the message feed and return its rows."""
    data = Dataset(spark, folder)
    publish_args = _get_publish_args(data)
    build_wide_table(spark, **publish_args)
    return refresh_wide_table(
        spark, **publish_args, messages=data.read("review_messages")
    ).rows()


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline (ingestion, sentiment, both topic runs, build) and return the wide table."""
    data = Dataset(spark, folder)
    results = daily.daily_refresh(
        spark,
        pages=data.location("review_pages"),
        tables=ReviewTables(*map(data.working_copy, KEYED_TABLES)),
        output=data.output("wide"),
        products=data.read("tracked_products"),
        countries=collect_countries(data.read("markets")),
        today=TODAY,
        sentiment_scorer=build_lexicon_scorer(data),
        topic_scorer=score_word_overlap,
    )
    return results["wide_table"].rows()


def erase_deleted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted reviews from all tables and return before and after row counts per table and market."""
    data = Dataset(spark, folder)
    tables = _write_table_copies(data, data.output)
    countries = collect_countries(data.read("markets"))
    build_wide_table(
        spark, tables=tables, countries=countries, output=data.output("wide")
    )
    messages = data.read("review_messages")
    return erase_deleted(
        spark,
        tables=tables,
        wide=data.output("wide"),
        countries=countries,
        messages=messages,
    )


def publish_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Query the wide table by catalog name for per-country metrics after a build, a refresh and a redaction."""
    data = Dataset(spark, folder)
    database = f"reviews_{uuid.uuid4().hex}"
    create_database(spark, database, data.output("database"))
    tables = _write_table_copies(
        data, lambda name: f"{CATALOG_PREFIX}{database}.{name}"
    )
    messages = data.read("review_messages")
    publish_args = _get_publish_args(data) | {
        "tables": tables,
        "output": f"{CATALOG_PREFIX}{database}.wide",
    }

    def summarize_stage(stage: str) -> DataFrame:
        summary_sql = f"""
            SELECT '{stage}' AS stage, country, count(*) AS row_count, count(DISTINCT id) AS ids,
                avg(double(stars)) AS mean_stars, avg(sentiment_score) AS mean_score,
                count_if(contains(review, '@') OR contains(title, '@')) AS at_sign_rows
            FROM {database}.wide GROUP BY country"""
        return materialize(spark.sql(summary_sql), stage)

    # Only the messages add new keys, so hot keys are computed once and reused for all three stages.
    hot_keys = find_hot_keys(
        spark, tables=tables, countries=publish_args["countries"], messages=messages
    )
    build_wide_table(spark, **publish_args, hot_keys=hot_keys)
    built = summarize_stage("built")
    upsert_reviews(spark, reviews=tables.reviews, messages=messages)
    refresh_wide_table(spark, **publish_args, messages=messages, hot_keys=hot_keys)
    refreshed = summarize_stage("refreshed")
    redact_named_table(spark, reviews=tables.reviews)
    build_wide_table(spark, **publish_args, hot_keys=hot_keys)
    return built.union(refreshed).union(summarize_stage("redacted"))


def enrichment_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the reviews of all markets to the three score tables, keeping all review fields."""
    return join_on_key(*Dataset(spark, folder).tables(*KEYED_TABLES))


def obt_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide table as a view: nothing is written, and later filters are pushed down to the sources."""
    data = Dataset(spark, folder)
    return select_wide_columns(
        join_on_key(*data.tables(*KEYED_TABLES)),
        collect_countries(data.read("markets")),
    )


def _write_table_copies(
    data: Dataset, get_location: Callable[[str], str]
) -> ReviewTables:
    for name in KEYED_TABLES:
        open_table(data.spark, get_location(name)).replace(data.read(name))
    return ReviewTables(*map(get_location, KEYED_TABLES))


def _get_publish_args(data: Dataset) -> dict:
    return {
        "tables": ReviewTables(*map(data.location, KEYED_TABLES)),
        "countries": collect_countries(data.read("markets")),
        "output": data.output("wide"),
    }
