"""DuckDB reference SQL for the queries in ``streams``."""

from starsift.plans.merges_sql import UPSERT_REVIEWS
from starsift.plans.shared_sql import (
    PAGES,
    latest_records_sql,
    records,
    redacted,
    tokens,
    to_utc_sql,
    with_sentiment_sql,
)
from starsift.plans.wide_table_sql import BUILD_OBT
from starsift.schemas import COMPLAINTS, TEXT_FIELDS

_MESSAGES = f"(SELECT DISTINCT * REPLACE ({to_utc_sql('published_at')} AS published_at) FROM review_messages)"

STREAM_ENRICH = f"""
    SELECT market, id, date, review, sentiment_score, sentiment_magnitude
    FROM {with_sentiment_sql(latest_records_sql(records(PAGES)))}"""

STREAM_UPSERT_REVIEWS = UPSERT_REVIEWS

STREAM_OBT = BUILD_OBT

STREAM_REDACT_CLASSIFY = f"""
    SELECT *, coalesce(array_to_string([w FOR w IN {list(COMPLAINTS)} IF list_contains({tokens()}, w)], ','), '')
        AS complaints
    FROM (SELECT message_id, published_at, market, id,
              {", ".join(f"{redacted(name)} AS {name}" for name in TEXT_FIELDS)}
          FROM {_MESSAGES})"""

STREAM_HOURLY_RATINGS = f"""
    SELECT market, store, date_trunc('hour', published_at) AS hour_start, count(*) AS messages,
        count(*) FILTER (stars <= 2) AS low_messages, avg(stars) AS mean_stars
    FROM {_MESSAGES} GROUP BY ALL"""

STREAM_LOW_STAR_BURSTS = f"""
    WITH gaps AS (
        SELECT *, published_at - lag(published_at) OVER (PARTITION BY market, product_id ORDER BY published_at) AS gap
        FROM {_MESSAGES} WHERE stars = 1 AND product_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
            OVER (PARTITION BY market, product_id ORDER BY published_at) AS burst
        FROM gaps)
    SELECT market, product_id, min(published_at) AS first_at, max(published_at) AS last_at, count(*) AS messages,
        count(DISTINCT id) AS distinct_reviews
    FROM numbered GROUP BY market, product_id, burst"""
