"""Queries for product and support teams: ratings, topics and customer complaints."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.scoring import build_lexicon_scorer
from starsift.reports import complaints, countries, feed, phrases, ratings
from starsift.sources.dataset import KEYED_TABLES, Dataset


def rating_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return ratings and reply rates per product, with store and market subtotals and a grand total."""
    return ratings.rating_rollup(Dataset(spark, folder).read("reviews"))


def rolling_product_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 28-day rolling and cumulative average rating per product and day."""
    return ratings.rolling_ratings(Dataset(spark, folder).read("reviews"))


def release_rating_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each release's rating and sentiment with those of the previous release."""
    return ratings.compare_releases(
        *Dataset(spark, folder).tables("reviews", "review_sentiment")
    )


def unanswered_negative_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most negative unanswered reviews per product."""
    return ratings.most_negative_unanswered(
        *Dataset(spark, folder).tables("reviews", "review_sentiment")
    )


def reply_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how customers change their rating after the developer replies."""
    return feed.reply_effect(Dataset(spark, folder).read("review_messages"))


def country_weekly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize volume, rating, sentiment, needs and complaints per country, store and ISO week."""
    return countries.weekly_scorecard(
        *Dataset(spark, folder).tables(*KEYED_TABLES, "markets")
    )


def topic_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mention rate of each of the 19 topics per country and month."""
    return countries.monthly_topic_shares(
        *Dataset(spark, folder).tables(*KEYED_TABLES, "markets")
    )


def topic_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rating and sentiment of reviews with and without each topic, per country."""
    return countries.topic_impact(
        *Dataset(spark, folder).tables(*KEYED_TABLES, "markets")
    )


def complaint_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily mentions of each complaint per market and flag spikes."""
    return complaints.complaint_spikes(
        *Dataset(spark, folder).tables("reviews", "review_complaints")
    )


def version_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most frequent complaints per app version."""
    return complaints.top_complaints_by_version(
        *Dataset(spark, folder).tables("reviews", "review_complaints")
    )


def need_complaint_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurrence counts and lift for each need and complaint pair."""
    return complaints.need_complaint_overlap(
        *Dataset(spark, folder).tables("review_needs", "review_complaints")
    )


def sentence_topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average sentiment of the sentences that mention each complaint topic."""
    data = Dataset(spark, folder)
    return complaints.sentiment_by_topic_word(
        data.read("reviews"), build_lexicon_scorer(data)
    )


def uncovered_complaint_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 phrases most typical of low-rated reviews that match no known topic."""
    return phrases.find_uncovered_phrases(
        *Dataset(spark, folder).tables("reviews", "review_needs", "review_complaints")
    )


def approx_frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent trigrams in each market's low-rated reviews."""
    return phrases.find_frequent_phrases(Dataset(spark, folder).read("reviews"))
