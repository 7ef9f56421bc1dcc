"""Score stored reviews and merge the results into the sentiment and topic tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import topic_columns
from starsift.functions.text import is_blank
from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.filters import filter_iso_week, filter_on_day, filter_pending
from starsift.operators.joins import skew_aware_join
from starsift.operators.keys import MESSAGE_ORDER, max_row_per_key, get_latest_messages
from starsift.operators.merge import MergeSpec
from starsift.operators.sizes import repartition_small_input
from starsift.schemas import (
    KEY_COLUMNS,
    MESSAGES,
    REVIEWS,
    SENTIMENT,
    SENTIMENT_MEASURES,
    build_score_schema,
)
from starsift.scoring import BLANK_TEXT, SentimentScorer, TopicScorer
from starsift.sources.catalog import open_keyed_table, open_table
from starsift.sources.staging import (
    ERROR,
    NULL_ID,
    RECORD_COLUMN,
    Staged,
    mark_rejects,
    stage_batch,
)
from starsift.sources.table import IdempotencyKey, Table


def enrich_sentiment(
    spark: SparkSession,
    *,
    reviews: str,
    sentiment: str,
    scorer: SentimentScorer,
    market: str | None = None,
    step: IdempotencyKey | None = None,
) -> JobResult:
    """Score each distinct review missing from the ``sentiment`` table and append the results.

    Rejected rows are quarantined and remain pending for the next run. All scored keys are new, so the staged
    files are appended without rewriting existing files. If ``market`` is set, both tables are specific to that
    market and have no ``market`` column.
    """
    require_parameters(reviews=reviews, sentiment=sentiment, scorer=scorer)
    table = open_keyed_table(spark, sentiment, market)
    unscored_df = filter_pending(
        open_keyed_table(spark, reviews, market).read(REVIEWS),
        table.read_or_empty(SENTIMENT),
    )
    staged = _stage_scores(
        table, scorer(select_texts_to_score(unscored_df)), SENTIMENT_MEASURES
    )
    return log_job_result(
        "enrich_sentiment", table, table.extend(staged.contents, staged.counts, step)
    )


def enrich_topics(
    spark: SparkSession,
    *,
    reviews: str,
    scores: str,
    topics: Sequence[str],
    scorer: TopicScorer,
    iso_week: int | None = None,
    iso_year: int | None = None,
    day: datetime.date | str | None = None,
    only_pending: bool = False,
    market: str | None = None,
    step: IdempotencyKey | None = None,
) -> JobResult:
    """Score reviews against ``topics`` and merge one column per topic into the table at ``scores``.

    Processes all reviews, including those already scored, unless filtered by ``day`` or ``iso_week`` (across all
    years unless ``iso_year`` is set). ``only_pending`` skips reviews that have a score for every topic, backfilling
    missing scores without repeating inference. A new topic adds a column; other columns keep their values.
    If ``market`` is set, both tables are specific to that market and have no ``market`` column.
    """
    require_parameters(reviews=reviews, scores=scores, topics=topics, scorer=scorer)
    schema = build_score_schema(topic_columns(topics))
    reviews_df = open_keyed_table(spark, reviews, market).read(REVIEWS)
    if iso_week is not None or iso_year is not None:
        reviews_df = filter_iso_week(reviews_df, iso_week, iso_year)
    if day is not None:
        reviews_df = filter_on_day(reviews_df, day)
    table = open_keyed_table(spark, scores, market)
    if only_pending:
        reviews_df = filter_pending(reviews_df, table.read_or_empty(schema).dropna())
    return classify_texts(
        select_texts_to_score(reviews_df), table, topics, scorer, step
    )


def classify_texts(
    texts_df: DataFrame,
    table: Table,
    topics: Sequence[str],
    scorer: TopicScorer,
    step: IdempotencyKey | None = None,
    *,
    all_reviews: bool = False,
) -> JobResult:
    """Score the output of :func:`select_texts_to_score` against ``topics``, then stage and merge the scores.

    Set ``all_reviews`` when the input covers every review, so the merge can skip checking its overlap with the table.
    """
    staged = _stage_scores(table, scorer(texts_df, topics), _score_columns(topics))
    return log_job_result(
        "enrich_topics",
        table,
        MergeSpec().into(table, staged, step, is_bulk=all_reviews),
    )


def rescore_edited(
    spark: SparkSession,
    *,
    reviews: str,
    messages: str,
    sentiment: str,
    scorer: SentimentScorer,
) -> JobResult:
    """Recompute sentiment for scored reviews whose latest message text matches none of their stored texts.

    Run this before merging the messages into ``reviews``, as edits cannot be detected after the merge.
    """
    require_parameters(
        reviews=reviews, messages=messages, sentiment=sentiment, scorer=scorer
    )
    table = open_keyed_table(spark, sentiment)
    messages_df = (
        open_table(spark, messages)
        .read(MESSAGES)
        .select(*KEY_COLUMNS, *MESSAGE_ORDER, "date", "review")
    )
    latest_df = get_latest_messages(messages_df).filter(~is_blank(F.col("review")))
    existing_df = (
        open_keyed_table(spark, reviews)
        .read(REVIEWS)
        .selectExpr(*KEY_COLUMNS, "review AS stored_review")
    )
    changed_keys_df = (
        skew_aware_join(
            existing_df, latest_df.select(*KEY_COLUMNS, "review"), KEY_COLUMNS, "inner"
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr("bool_or(stored_review <=> review) AS known"))
        .filter("NOT known")
    )
    scored_keys_df = table.read_or_empty(SENTIMENT).select(*KEY_COLUMNS).distinct()
    edited_df = latest_df.join(changed_keys_df, KEY_COLUMNS, "left_semi").join(
        scored_keys_df, KEY_COLUMNS, "left_semi"
    )
    scored_df = scorer(edited_df.select("market", "id", "date", "review"))
    flagged_df = mark_rejects(scored_df, F.col("error"), ["date"]).select(
        *SENTIMENT.names, ERROR, RECORD_COLUMN
    )
    return log_job_result(
        "rescore_edited", table, MergeSpec().into(table, stage_batch(table, flagged_df))
    )


def score_all_rows(
    spark: SparkSession,
    *,
    reviews: str,
    output: str,
    topics: Sequence[str],
    scorer: TopicScorer,
) -> JobResult:
    """Score every row of ``reviews`` as is, overwriting ``output`` with the scores and quarantining rejected rows."""
    require_parameters(reviews=reviews, output=output, topics=topics, scorer=scorer)
    table = open_table(spark, output)
    texts_df = repartition_small_input(
        open_keyed_table(spark, reviews)
        .read(REVIEWS)
        .select("market", "id", "date", "review")
    )
    flagged_df = mark_rejects(scorer(texts_df, topics), F.col("error"), ["date"])
    staged = stage_batch(
        table,
        flagged_df.select(
            "market", "id", *_score_columns(topics), ERROR, RECORD_COLUMN
        ),
    )
    return log_job_result(
        "score_all_rows", table, table.publish(staged.contents, staged.counts)
    )


def select_texts_to_score(reviews: DataFrame) -> DataFrame:
    """Return the latest text per key. Invalid rows are kept with null text to avoid a second scan for rejects."""
    reject_reason = F.when(F.col("id").isNull(), NULL_ID).when(
        is_blank(F.col("review")), BLANK_TEXT
    )
    flagged_df = reviews.withColumn("problem", reject_reason).selectExpr(
        "market",
        "id",
        "problem",
        "IF(problem IS NULL, NULL, date) AS problem_date",
        "date",
        "IF(problem IS NULL, review, NULL) AS review",
    )
    latest_df = max_row_per_key(
        flagged_df,
        [*KEY_COLUMNS, "problem", "problem_date"],
        ["date", "review"],
        copies=F.count("*"),
    )
    return latest_df.drop("problem_date")


def _score_columns(topics: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"scores[{index}] AS `{name}`")
        for index, name in enumerate(topic_columns(topics))
    ]


def _stage_scores(
    table: Table, scored_df: DataFrame, columns: Sequence[Column | str]
) -> Staged:
    flagged_df = mark_rejects(
        scored_df, F.coalesce("problem", "error"), ["date", "copies"]
    )
    return stage_batch(
        table, flagged_df.select("market", "id", *columns, ERROR, RECORD_COLUMN)
    )
