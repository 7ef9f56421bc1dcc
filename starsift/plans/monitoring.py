"""Queries that monitor the pipeline: scoring coverage, late arrivals, edits and score quality."""

from pyspark.sql import DataFrame, SparkSession

from starsift.reports import coverage, feed, models, ratings
from starsift.scoring.linear import LinearTopicScorer
from starsift.sources.dataset import KEYED_TABLES, Dataset


def pending_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews that lack a score row and are therefore missing from the wide table."""
    return coverage.find_unscored_reviews(*Dataset(spark, folder).tables(*KEYED_TABLES))


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews included in the wide table, by market and ISO week."""
    return coverage.weekly_coverage(*Dataset(spark, folder).tables(*KEYED_TABLES))


def lookback_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews in the feed that each lookback window would miss."""
    return feed.count_lookback_misses(
        *Dataset(spark, folder).tables("reviews", "review_messages")
    )


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how long new reviews take to arrive in the feed, by store."""
    return feed.estimate_arrival_lag(
        *Dataset(spark, folder).tables("review_messages", "reviews")
    )


def review_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each review's revision history, which an upsert does not preserve."""
    return feed.build_edit_history(Dataset(spark, folder).read("review_messages"))


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift between the monthly and overall distributions of each complaint score."""
    return models.score_drift(
        *Dataset(spark, folder).tables("reviews", "review_complaints")
    )


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the stored linear model against the stored complaint scores at nine thresholds."""
    reviews_df, complaints_df, weights_df = Dataset(spark, folder).tables(
        "reviews", "review_complaints", "topic_model"
    )
    return models.scorer_agreement(
        reviews_df, complaints_df, LinearTopicScorer(weights_df)
    )


def star_sentiment_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate star ratings against text sentiment."""
    return ratings.sentiment_distribution_by_stars(
        *Dataset(spark, folder).tables("reviews", "review_sentiment")
    )


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of sentiment score and magnitude per market and store."""
    return ratings.sentiment_percentiles(
        *Dataset(spark, folder).tables("reviews", "review_sentiment")
    )
