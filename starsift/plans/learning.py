"""Queries that train models on the stored reviews and scores."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.learning import lexicon
from starsift.learning.segments import segment_reviews
from starsift.learning.text_models import train_sentiment_model, train_topic_model
from starsift.learning.themes import discover_themes
from starsift.learning.topic_effects import fit_topic_effects
from starsift.sources.dataset import Dataset

HELD_OUT_FROM = datetime.date(2024, 12, 16)


def learn_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model on the stored scores of older reviews and predict on the newer holdout set."""
    data = Dataset(spark, folder)
    tables = data.tables("reviews", "review_sentiment")
    return train_sentiment_model(
        *tables, model=data.output("model"), held_out_from=HELD_OUT_FROM
    ).predictions


def learn_complaint_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a complaint model on the stored scores of older reviews and predict on the newer holdout set."""
    data = Dataset(spark, folder)
    tables = data.tables("reviews", "review_complaints")
    return train_topic_model(
        *tables, model=data.output("model"), held_out_from=HELD_OUT_FROM
    ).predictions


def learn_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn word weights from star ratings and join the current lexicon weights for comparison."""
    data = Dataset(spark, folder)
    learned_df = lexicon.learn_lexicon(
        data.read("reviews"), output=data.output("lexicon")
    ).rows()
    return learned_df.join(
        data.read("sentiment_lexicon").withColumnRenamed("weight", "current_weight"),
        "word",
        "left",
    )


def star_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of each need and complaint on the star rating, controlling for the other topics."""
    return fit_topic_effects(
        *Dataset(spark, folder).tables("reviews", "review_needs", "review_complaints")
    )


def review_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster reviews into seven segments by their complaint scores."""
    data = Dataset(spark, folder)
    return segment_reviews(
        data.read("review_complaints"), output=data.output("segments")
    )


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Discover themes in unlabeled review text and return them with their top words."""
    return discover_themes(Dataset(spark, folder).read("reviews"))
