"""DuckDB SQL equivalents of the queries in ``wide_table``."""

from starsift.plans.ingest_sql import INGEST_REVIEWS
from starsift.plans.scoring_sql import enrich_sentiment_sql, enrich_topics_sql
from starsift.plans.shared_sql import (
    DAY,
    LATEST_MESSAGES,
    REVIEWS_AFTER_MESSAGES,
    columns,
    redacted,
    wide,
)
from starsift.schemas import COMPLAINTS, NEEDS, REVIEW_FIELDS, SENTIMENT_MEASURES
from starsift.sources.dataset import KEYED_TABLES

BUILD_OBT = f"FROM {wide()}"

OBT_PROJECT = BUILD_OBT

REFRESH_OBT_INCREMENTAL = f"FROM {wide(REVIEWS_AFTER_MESSAGES)}"

DAILY_REFRESH = f"WITH loaded AS MATERIALIZED ({INGEST_REVIEWS}) FROM " + wide(
    "loaded",
    enrich_sentiment_sql("loaded"),
    enrich_topics_sql("loaded", f"week({DAY}) = 3", "review_needs", NEEDS),
    enrich_topics_sql("loaded", f"week({DAY}) = 3", "review_complaints", COMPLAINTS),
)

_KEYS_BY_TABLE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, market, id FROM {name}" for name in KEYED_TABLES
)

ERASE_DELETED_REVIEWS = f"""
    WITH down AS (
        SELECT market, id, true AS gone FROM {LATEST_MESSAGES} WHERE deleted
        UNION SELECT market, id, true FROM reviews ANTI JOIN review_messages USING (market, id) WHERE deleted)
    SELECT table_name, market, count(*) AS rows_before, count(*) - count(gone) AS rows_after,
        count(DISTINCT id) FILTER (gone) AS ids_erased
    FROM ({_KEYS_BY_TABLE}
          UNION ALL SELECT 'wide', market, id FROM {wide()} w JOIN markets ON w.country = country_merge)
    LEFT JOIN down USING (market, id) GROUP BY ALL"""

PUBLISH_NAMED_TABLES = f"""
    WITH refreshed AS MATERIALIZED {wide(REVIEWS_AFTER_MESSAGES)}
    SELECT stage, country, count(*) AS row_count, count(DISTINCT id) AS ids, avg(stars) AS mean_stars,
        avg(sentiment_score) AS mean_score, count(*) FILTER ('@' IN review OR '@' IN title) AS at_sign_rows
    FROM (
        SELECT 'built' AS stage, * FROM {wide()}
        UNION ALL SELECT 'refreshed', * FROM refreshed
        UNION ALL SELECT 'redacted', * REPLACE ({redacted("review")} AS review, {redacted("title")} AS title)
        FROM refreshed)
    GROUP BY ALL"""

ENRICHMENT_JOIN = f"""
    SELECT id, market, {columns(REVIEW_FIELDS + SENTIMENT_MEASURES + NEEDS + COMPLAINTS)}
    FROM reviews JOIN review_sentiment USING (market, id) JOIN review_needs USING (market, id)
    JOIN review_complaints USING (market, id)"""
