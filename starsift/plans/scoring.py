"""Queries that score reviews for sentiment and topics."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.labels import topics_from_columns
from starsift.jobs import enrich
from starsift.jobs.outcome import JobResult
from starsift.operators.filters import filter_pending
from starsift.operators.keys import get_latest_texts
from starsift.operators.sizes import repartition_small_input
from starsift.operators.topics import select_best_topic, explode_topic_scores
from starsift.schemas import COMPLAINTS, NEEDS
from starsift.scoring.lexicon import LexiconScorer
from starsift.scoring.linear import LinearTopicScorer
from starsift.scoring.overlap import score_word_overlap
from starsift.scoring.service import RecordedScorer
from starsift.sources.dataset import Dataset
from starsift.sources.staging import ERROR
from starsift.sources.table import Table

AD_HOC_TOPICS = (
    "payment method",
    "customer service",
    "gift card",
    "app crash",
    "login",
)
CHANGED_TOPICS = ("login", "App crash", "gift-card")
MODEL_MAX_TOKENS = 1024


def enrich_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending reviews with the lexicon and return the sentiment table."""
    data = Dataset(spark, folder)
    locations = {
        "reviews": data.location("reviews"),
        "sentiment": data.working_copy("review_sentiment"),
    }
    return enrich.enrich_sentiment(
        spark, **locations, scorer=build_lexicon_scorer(data)
    ).rows()


def enrich_sentiment_service(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending reviews from recorded service responses and return the sentiment table, excluding failures."""
    data = Dataset(spark, folder)
    locations = {
        "reviews": data.location("reviews"),
        "sentiment": data.working_copy("review_sentiment"),
    }
    return enrich.enrich_sentiment(
        spark, **locations, scorer=RecordedScorer(data.read("sentiment_replies"))
    ).rows()


def enrich_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Classify all reviews by word overlap and return the needs table."""
    return _classify_reviews(
        Dataset(spark, folder), "review_needs", topics_from_columns(NEEDS)
    )


def enrich_topics_isoweek(spark: SparkSession, folder: str) -> DataFrame:
    """Classify reviews from ISO week 1 of any year and return the complaints table."""
    return _classify_reviews(
        Dataset(spark, folder),
        "review_complaints",
        topics_from_columns(COMPLAINTS),
        iso_week=1,
    )


def enrich_topics_day(spark: SparkSession, folder: str) -> DataFrame:
    """Classify reviews dated 2025-01-12 and return the needs table."""
    return _classify_reviews(
        Dataset(spark, folder),
        "review_needs",
        topics_from_columns(NEEDS),
        day=datetime.date(2025, 1, 12),
    )


def enrich_topics_new_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Classify all reviews against one existing and two new topics and return the complaints table."""
    return _classify_reviews(
        Dataset(spark, folder), "review_complaints", CHANGED_TOPICS
    )


def enrich_topics_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Classify only reviews that lack a row with all six scores and return the complaints table."""
    return _classify_reviews(
        Dataset(spark, folder),
        "review_complaints",
        topics_from_columns(COMPLAINTS),
        only_pending=True,
    )


def pending_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return review rows with no matching sentiment row."""
    return filter_pending(*Dataset(spark, folder).tables("reviews", "review_sentiment"))


def sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review row's lexicon-based sentiment, or the reason it could not be scored."""
    data = Dataset(spark, folder)
    return build_lexicon_scorer(data)(
        repartition_small_input(data.read("reviews").select("market", "id", "review"))
    ).drop("review")


def rescore_edited_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new sentiment for already scored reviews whose text changed in the feed, and return the staged rows."""
    data = Dataset(spark, folder)
    result = enrich.rescore_edited(
        spark,
        reviews=data.location("reviews"),
        messages=data.location("review_messages"),
        sentiment=data.working_copy("review_sentiment"),
        scorer=build_lexicon_scorer(data),
    )
    return result.table.staging.read()


def zero_shot_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Score every review against each topic in an ad hoc list."""
    scored_df = score_word_overlap(
        get_latest_texts(Dataset(spark, folder).read("reviews")), AD_HOC_TOPICS
    )
    return explode_topic_scores(scored_df, AD_HOC_TOPICS).select(
        "market", "id", "label", "score"
    )


def zero_shot_best_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review's most likely need, with its softmax probability over the 13 needs."""
    topics = topics_from_columns(NEEDS)
    scored_df = score_word_overlap(
        get_latest_texts(Dataset(spark, folder).read("reviews")), topics
    )
    return select_best_topic(scored_df, topics).select(
        "market", "id", "label", "probability"
    )


def batch_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review row's complaint scores from the stored linear model, or its rejection reason."""
    result = _apply_stored_model(Dataset(spark, folder))
    return result.rows().unionByName(
        _read_quarantined_rows(result), allowMissingColumns=True
    )


def row_error_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Score valid review rows with the stored model and return only the rejected, quarantined rows."""
    return _read_quarantined_rows(_apply_stored_model(Dataset(spark, folder)))


def build_lexicon_scorer(data: Dataset) -> LexiconScorer:
    return LexiconScorer(data.read("sentiment_lexicon"))


def _classify_reviews(
    data: Dataset, table: str, topics: Sequence[str], **selection: object
) -> DataFrame:
    locations = {
        "reviews": data.location("reviews"),
        "scores": data.working_copy(table),
    }
    return enrich.enrich_topics(
        data.spark, **locations, topics=topics, scorer=score_word_overlap, **selection
    ).rows()


def _apply_stored_model(data: Dataset) -> JobResult:
    model_table = Table(data.spark, data.output("model"))
    model_table.replace(data.read("topic_model"))
    scorer = LinearTopicScorer.load(data.spark, model_table.location, MODEL_MAX_TOKENS)
    locations = {"reviews": data.location("reviews"), "output": data.output("scores")}
    return enrich.score_all_rows(
        data.spark, **locations, topics=topics_from_columns(COMPLAINTS), scorer=scorer
    )


def _read_quarantined_rows(result: JobResult) -> DataFrame:
    return result.table.quarantine.read().selectExpr(
        "market", "id", f"{ERROR} AS error"
    )
