"""Per-review aggregates that let reports compute join totals without a row-level join.

Review keys are not guaranteed to be unique, so a key with ``r`` review rows and ``s`` score rows produces
``r * s`` joined rows. Pre-aggregating each table and multiplying gives the same sums. This reduces hot keys
before the shuffle and avoids join fan-out.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.keys import drop_null_keys
from starsift.schemas import KEY_COLUMNS

# Minimum score for a review to count as mentioning a topic.
MENTION_THRESHOLD = 0.5


def aggregate_by(
    df: DataFrame, by: Sequence[str | Column], *aggregates: str
) -> DataFrame:
    """Group by ``by`` and compute aggregates given as SQL expressions."""
    return df.groupBy(*by).agg(*map(F.expr, aggregates))


def aggregate_per_review(
    df: DataFrame, *aggregates: str, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Aggregate by review key and ``by``. Rows with a null id are dropped because they never match in a join."""
    return aggregate_by(drop_null_keys(df), [*KEY_COLUMNS, *by], *aggregates)


def aggregate_reviews(reviews: DataFrame, *by: str | Column) -> DataFrame:
    """Compute ``review_rows``, ``star_count`` and ``star_sum``, grouped by review key and ``by``."""
    return aggregate_per_review(
        reviews,
        "count(*) AS review_rows",
        "count(stars) AS star_count",
        "sum(double(stars)) AS star_sum",
        by=by,
    )


def aggregate_sentiment(sentiment: DataFrame) -> DataFrame:
    """Compute ``sentiment_rows`` and the count and sum of scores and magnitudes per review key."""
    return aggregate_per_review(
        sentiment,
        "count(*) AS sentiment_rows",
        "count(sentiment_score) AS score_count",
        "sum(sentiment_score) AS score_sum",
        "count(sentiment_magnitude) AS magnitude_count",
        "sum(sentiment_magnitude) AS magnitude_sum",
    )


def aggregate_topics(scores: DataFrame, table: str, labels: Sequence[str]) -> DataFrame:
    """Count ``<table>_rows``, ``<table>_mentioning`` (any label), ``<label>_scores``, ``<label>_mentions`` per key."""
    return aggregate_per_review(
        scores,
        f"count(*) AS {table}_rows",
        f"count_if({mentions_any(labels)}) AS {table}_mentioning",
        *(f"count(`{label}`) AS {label}_scores" for label in labels),
        *(
            f"count_if(`{label}` >= {MENTION_THRESHOLD}) AS {label}_mentions"
            for label in labels
        ),
    )


def join_aggregates(*aggregated_dfs: DataFrame) -> DataFrame:
    """Inner join aggregates on the review key. Pre-aggregation has already removed key skew."""
    return reduce(lambda left, right: left.join(right, KEY_COLUMNS), aggregated_dfs)


def mentions_any(labels: Sequence[str]) -> str:
    """Build a SQL predicate for whether a row mentions any label; null instead of false if any score is null."""
    return (
        "(" + " OR ".join(f"`{label}` >= {MENTION_THRESHOLD}" for label in labels) + ")"
    )


def unpivot_sql(columns: str, values: Iterable[str]) -> str:
    """Build a ``stack`` call that emits one row per entry of ``values``, each an expression list for ``columns``."""
    entries = list(values)
    return f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})"
