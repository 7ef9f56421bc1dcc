"""DuckDB reference SQL for the queries in ``scoring``."""

from collections.abc import Sequence

from starsift.functions.labels import topics_from_columns
from starsift.plans.scoring import AD_HOC_TOPICS
from starsift.plans.shared_sql import (
    IS_BLANK,
    DAY,
    LATEST_MESSAGES,
    MODEL_SCORES,
    REVIEW_COLUMNS,
    columns,
    latest_texts_sql,
    upsert_sql,
    word_overlap_sql,
    tokens,
    with_sentiment_sql,
)
from starsift.schemas import COMPLAINTS, NEEDS, SENTIMENT

_SENTIMENT_COLUMNS = columns(SENTIMENT.names)


def enrich_sentiment_sql(reviews: str) -> str:
    """Build SQL for the sentiment table after scoring the pending rows of ``reviews``."""
    pending = f"(FROM {reviews} ANTI JOIN review_sentiment USING (market, id))"
    return f"""(
        SELECT {_SENTIMENT_COLUMNS} FROM review_sentiment
        UNION ALL SELECT {_SENTIMENT_COLUMNS} FROM {with_sentiment_sql(latest_texts_sql(pending))})"""


def enrich_topics_sql(
    reviews: str,
    selection: str,
    table: str,
    topic_columns: Sequence[str],
    kept: Sequence[str] = (),
) -> str:
    """Build SQL for a topic table after classifying the rows of ``reviews`` that match ``selection``."""
    score_exprs = ", ".join(
        f'{word_overlap_sql(name)} AS "{name}"' for name in topic_columns
    )
    batch = f"(SELECT market, id, {score_exprs} FROM {latest_texts_sql(reviews, selection)})"
    return upsert_sql(table, batch, topic_columns, kept)


def _topic_scores_sql(topics: Sequence[str]) -> str:
    queries = (
        f"SELECT market, id, {index} AS place, '{topic}' AS label, {word_overlap_sql(topic)} AS score FROM texts"
        for index, topic in enumerate(topics)
    )
    return f"(WITH texts AS MATERIALIZED {latest_texts_sql()} {' UNION ALL '.join(queries)})"


ENRICH_SENTIMENT = f"FROM {enrich_sentiment_sql('reviews')}"

ENRICH_SENTIMENT_SERVICE = f"""
    SELECT {_SENTIMENT_COLUMNS} FROM review_sentiment
    UNION ALL
    SELECT market, id, (reply ->> '$.sentiment.score')::DOUBLE AS score,
        (reply ->> '$.sentiment.magnitude')::DOUBLE AS magnitude
    FROM {latest_texts_sql("(FROM reviews ANTI JOIN review_sentiment USING (market, id))")}
    JOIN (SELECT DISTINCT text, IF(json_valid(body), body, NULL) AS reply FROM sentiment_replies WHERE status = 200)
        ON text = review
    WHERE score BETWEEN -1 AND 1 AND magnitude >= 0"""

ENRICH_TOPICS = f"FROM {enrich_topics_sql('reviews', 'true', 'review_needs', NEEDS)}"

ENRICH_TOPICS_ISOWEEK = f"FROM {enrich_topics_sql('reviews', f'week({DAY}) = 1', 'review_complaints', COMPLAINTS)}"

ENRICH_TOPICS_DAY = "FROM " + enrich_topics_sql(
    "reviews", f"{DAY} = DATE '2025-01-12'", "review_needs", NEEDS
)

ENRICH_TOPICS_NEW_LABELS = "FROM " + enrich_topics_sql(
    "reviews",
    "true",
    "(SELECT *, NULL::DOUBLE AS app_crash, NULL::DOUBLE AS gift_card FROM review_complaints)",
    ("login", "app_crash", "gift_card"),
    kept=COMPLAINTS,
)

_FULLY_SCORED = f"(FROM review_complaints WHERE list_count([{columns(COMPLAINTS)}]) = {len(COMPLAINTS)})"

ENRICH_TOPICS_PENDING = "FROM " + enrich_topics_sql(
    f"(FROM reviews ANTI JOIN {_FULLY_SCORED} USING (market, id))",
    "true",
    "review_complaints",
    COMPLAINTS,
)

PENDING_ANTI_JOIN = f"SELECT {REVIEW_COLUMNS} FROM reviews ANTI JOIN review_sentiment USING (market, id)"

SENTIMENT_SCORE = f"""
    SELECT {_SENTIMENT_COLUMNS}, CASE WHEN {IS_BLANK} THEN 'blank_text' END AS error FROM {with_sentiment_sql("reviews")}"""

_EDITED_REVIEWS = f"""(
    FROM {LATEST_MESSAGES} SEMI JOIN reviews stored USING (market, id) SEMI JOIN review_sentiment USING (market, id)
    ANTI JOIN reviews same USING (market, id, review) WHERE NOT {IS_BLANK})"""

RESCORE_EDITED_REVIEWS = (
    f"SELECT {_SENTIMENT_COLUMNS} FROM {with_sentiment_sql(_EDITED_REVIEWS)}"
)

ZERO_SHOT_TOPICS = (
    f"SELECT market, id, label, score FROM {_topic_scores_sql(AD_HOC_TOPICS)}"
)

ZERO_SHOT_BEST_TOPIC = f"""
    SELECT market, id, first(label ORDER BY score DESC, place) FILTER (score > 0) AS label,
        exp(max(score)) / sum(exp(score)) AS probability
    FROM {_topic_scores_sql(topics_from_columns(NEEDS))} GROUP BY market, id"""

_REJECTION_REASON = f"CASE WHEN {IS_BLANK} THEN 'blank_text' WHEN len({tokens()}) > 1024 THEN 'too_long' END"
_LABEL_COLUMNS = ", ".join(
    f"""max(model_score) FILTER (label = '{label}') AS "{label}" """
    for label in COMPLAINTS
)

BATCH_INFERENCE = f"""
    SELECT market, id, {columns(COMPLAINTS)}, {_REJECTION_REASON} AS error
    FROM reviews
    LEFT JOIN (SELECT review, {_LABEL_COLUMNS} FROM {MODEL_SCORES} GROUP BY review HAVING {_REJECTION_REASON} IS NULL)
        USING (review)"""

ROW_ERROR_ISOLATION = f"SELECT market, id, {_REJECTION_REASON} AS error FROM reviews WHERE error IS NOT NULL"
