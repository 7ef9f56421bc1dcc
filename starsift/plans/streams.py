"""Queries that replay stored tables through the streaming pipelines and return the output tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.wide import collect_countries
from starsift.plans.scoring import build_lexicon_scorer
from starsift.schemas import KEY_COLUMNS, REVIEWS, SENTIMENT_MEASURES, TABLES
from starsift.session import is_local
from starsift.sources.dataset import KEYED_TABLES, Dataset
from starsift.sources.table import Table
from starsift.streaming.feeds import replay_as_stream
from starsift.streaming.ratings import hourly_ratings, low_star_bursts
from starsift.streaming.reviews import (
    TAGGED_MESSAGES_SCHEMA,
    enrich_pages,
    redact_and_tag,
    upsert_messages,
)
from starsift.streaming.run import StreamRunner
from starsift.streaming.wide_table import join_arrivals


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all landed pages into empty tables and return each review's latest text and sentiment."""
    data = Dataset(spark, folder)
    reviews = data.output("reviews")
    sentiment = data.output("sentiment")
    pages_df = _replay_table(data, "review_pages")
    scorer = build_lexicon_scorer(data)
    enrich_pages(
        pages_df,
        reviews=reviews,
        sentiment=sentiment,
        scorer=scorer,
        run=_create_run(data),
    ).awaitTermination()
    scored_df = (
        Table(spark, reviews)
        .read()
        .join(Table(spark, sentiment).read(), KEY_COLUMNS, "left")
    )
    return scored_df.select("market", "id", "date", "review", *SENTIMENT_MEASURES)


def stream_upsert_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the message stream into the reviews table and return the table."""
    data = Dataset(spark, folder)
    reviews = data.working_copy("reviews")
    upsert_messages(
        _replay_table(data, "review_messages"), reviews=reviews, run=_create_run(data)
    ).awaitTermination()
    return Table(spark, reviews).read(REVIEWS)


def stream_redact_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the message stream, redact PII and tag each message with its complaint keywords."""
    data = Dataset(spark, folder)
    output = data.output("tagged")
    redact_and_tag(
        _replay_table(data, "review_messages"),
        output=output,
        run=_create_stateful_run(data),
    ).awaitTermination()
    return Table(spark, output).read_or_empty(TAGGED_MESSAGES_SCHEMA)


def stream_obt(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table by streaming and joining the reviews and their three score tables."""
    data = Dataset(spark, folder)
    output = data.output("wide")
    countries = collect_countries(data.read("markets"))
    streams = [_replay_table(data, name) for name in KEYED_TABLES]
    join_arrivals(
        *streams, countries=countries, output=output, run=_create_run(data)
    ).awaitTermination()
    return Table(spark, output).read()


def stream_hourly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return the message count and mean rating per market, store and hour."""
    data = Dataset(spark, folder)
    output = data.output("hours")
    hourly_ratings(
        _replay_table(data, "review_messages"),
        output=output,
        run=_create_stateful_run(data),
    ).awaitTermination()
    return Table(spark, output).read()


def stream_low_star_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return the bursts of one-star messages for each product."""
    data = Dataset(spark, folder)
    output = data.output("bursts")
    low_star_bursts(
        _replay_table(data, "review_messages"), output=output, run=_create_run(data)
    ).awaitTermination()
    return Table(spark, output).read()


def _replay_table(data: Dataset, name: str) -> DataFrame:
    return replay_as_stream(
        data.spark, data.location(name), TABLES[name], data.output(f"feeds/{name}")
    )


def _create_run(data: Dataset) -> StreamRunner:
    return StreamRunner(data.output("checkpoint"))


def _create_stateful_run(data: Dataset) -> StreamRunner:
    """Create a runner with one state partition per core in local mode, where more only add commit overhead."""
    num_cores = data.spark.sparkContext.defaultParallelism
    return StreamRunner(
        data.output("checkpoint"),
        state_partitions=num_cores if is_local(data.spark) else None,
    )
