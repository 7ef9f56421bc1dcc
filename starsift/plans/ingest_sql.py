"""DuckDB reference SQL for the queries in ``ingest``."""

from starsift.plans.shared_sql import (
    DAY,
    PAGES,
    REVIEW_COLUMNS,
    TRACKED_PAGES,
    parse_day_sql,
    upsert_sql,
    latest_records_sql,
    loadable_pages_sql,
    records,
    redacted,
    to_utc_sql,
)
from starsift.schemas import REVIEW_FIELDS, TEXT_FIELDS

_TODAY = "DATE '2025-01-19'"
_LOADABLE_RECORDS = records(loadable_pages_sql(TRACKED_PAGES))


def _start_day_sql(today: str) -> str:
    return f"CASE WHEN mark IS NOT NULL THEN coalesce({parse_day_sql('mark')}, {today}) - 1 END"


def _reviews_after_load_sql(
    target: str, source: str, today: str, product_key: str = "0"
) -> str:
    candidates = f"""(
        SELECT r.* FROM {source} r
        LEFT JOIN (SELECT market, {product_key} AS marked_product, max(date) AS mark FROM {target} GROUP BY ALL) m
            ON m.market = r.market AND m.marked_product = {product_key.replace("product_id", "requested_product")}
        WHERE mark IS NULL OR {DAY} >= {_start_day_sql(today)})"""
    return upsert_sql(target, latest_records_sql(candidates), REVIEW_FIELDS)


INGEST_REVIEWS = f"FROM {_reviews_after_load_sql('reviews', _LOADABLE_RECORDS, _TODAY)}"

INGEST_REVIEWS_BY_PRODUCT = f"FROM {_reviews_after_load_sql('reviews', _LOADABLE_RECORDS, _TODAY, 'product_id')}"

BACKFILL_REVIEWS_REDACTED = f"""
    SELECT * REPLACE ({", ".join(f"{redacted(name)} AS {name}" for name in TEXT_FIELDS)})
    FROM (SELECT {REVIEW_COLUMNS} FROM {latest_records_sql(_LOADABLE_RECORDS)})"""

_NEXT_RECORDS = "(FROM dated WHERE number = (SELECT max(loads) + 1 FROM states))"

# Each table snapshot includes a sentinel row so that an empty table does not end the recursion.
INGEST_CATCH_UP = f"""
    WITH RECURSIVE dated AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY run_day) AS number
        FROM {_LOADABLE_RECORDS}
        JOIN (SELECT fetch_id, min({to_utc_sql("fetched_at")})::DATE AS run_day FROM review_pages GROUP BY ALL)
            USING (fetch_id)),
    states AS (
        (SELECT 0 AS loads, * FROM (SELECT {REVIEW_COLUMNS} FROM reviews UNION ALL BY NAME SELECT NULL AS market))
        UNION ALL
        (SELECT (SELECT max(loads) + 1 FROM states), *
         FROM (FROM {_reviews_after_load_sql("states", _NEXT_RECORDS, "run_day")})
         WHERE (SELECT max(loads) FROM states) < (SELECT max(number) FROM dated)))
    SELECT {REVIEW_COLUMNS} FROM states WHERE market IS NOT NULL AND loads = (SELECT max(loads) FROM states)"""

HIGH_WATER_MARK = "SELECT market, max(date) AS mark FROM reviews GROUP BY market"

LOOKBACK_START = f"""
    SELECT market, product_id, mark,
        CASE WHEN mark IS NULL THEN 'full' WHEN {parse_day_sql("mark")} IS NULL THEN 'fallback' ELSE 'incremental' END AS mode,
        {_start_day_sql(_TODAY)} AS start_day, product_mark
    FROM tracked_products LEFT JOIN ({HIGH_WATER_MARK}) USING (market)
    LEFT JOIN (SELECT market, product_id, max(date) AS product_mark FROM reviews GROUP BY ALL)
        USING (market, product_id)"""

FETCH_REVIEW_PAGES = f"""
    WITH review_pages AS (
        SELECT market, product_id, page, status, body
        FROM api_replies a JOIN ({LOOKBACK_START}) s USING (market, product_id)
        WHERE a.start_day = coalesce(s.start_day::VARCHAR, 'none')),
    numbers AS (SELECT unnest(generate_series(1, greatest(max(page), 0) + 1))::INTEGER AS page FROM review_pages)
    SELECT market, product_id, page, IF(state IS NULL, 200, status) AS status,
        IF(state IS NULL, '{{"reviews": []}}', body) AS body
    FROM (FROM tracked_products, numbers) LEFT JOIN {PAGES} USING (market, product_id, page)
    QUALIFY page <= min(page) FILTER (state IS DISTINCT FROM 'ok') OVER (PARTITION BY market, product_id)"""

REVIEW_PAGE_SCAN = f"""
    SELECT fetch_id, page, market, product_id, {to_utc_sql("fetched_at")} AS fetched_at, status, body
    FROM {loadable_pages_sql(PAGES)}"""

REVIEW_JSON_FLATTEN = f"SELECT fetch_id, page, pos, {REVIEW_COLUMNS}, {DAY} AS review_day FROM {records(PAGES)}"

REVIEW_PROJECT = f"""
    SELECT {REVIEW_COLUMNS}
    FROM {records(PAGES)} JOIN (SELECT fetch_id, page FROM review_pages) USING (fetch_id, page)"""

INGEST_METRICS = f"""
    WITH landed AS MATERIALIZED {PAGES},
    fetches AS (
        SELECT fetch_id, count(page) AS pages_read,
            coalesce(sum(json_array_length(document, '$.reviews')), 0)::BIGINT AS records_read
        FROM (SELECT DISTINCT fetch_id FROM landed) LEFT JOIN {loadable_pages_sql("landed")} USING (fetch_id) GROUP BY ALL)
    SELECT fetch_id, arg_min(market, page) AS market, arg_min(product_id, page) AS product_id, pages_read, records_read,
        coalesce(max(state) FILTER (page = pages_read + 1), 'missing') AS stop_reason,
        count(*) FILTER (page > pages_read + 1) AS pages_skipped
    FROM landed JOIN fetches USING (fetch_id) GROUP BY fetch_id, pages_read, records_read"""

REFETCH_PLAN = f"""
    SELECT market, product_id, fetch_id, coalesce(stop_reason, 'never_fetched') AS reason,
        coalesce(pages_read, 0) + 1 AS first_unread_page
    FROM tracked_products LEFT JOIN (
        FROM ({INGEST_METRICS})
        JOIN (SELECT fetch_id, min(fetched_at) AS started_at FROM review_pages GROUP BY ALL) USING (fetch_id)
        QUALIFY row_number() OVER (PARTITION BY market, product_id ORDER BY started_at DESC, fetch_id DESC) = 1
    ) USING (market, product_id)
    WHERE reason != 'empty'"""

INGEST_QUARANTINE = f"""
    WITH checked AS MATERIALIZED {records(PAGES)}
    SELECT fetch_id, page, NULL::INTEGER AS pos, state AS reason, market, NULL AS id
    FROM {PAGES} WHERE state IN ('failed', 'malformed')
    UNION ALL SELECT fetch_id, page, pos, 'null_id', market, id FROM checked WHERE id IS NULL
    UNION ALL SELECT fetch_id, page, pos, 'invalid_date', market, id FROM checked WHERE {DAY} IS NULL
    UNION ALL SELECT fetch_id, page, pos, 'invalid_stars', market, id FROM checked
    WHERE NOT coalesce(TRY_CAST(record ->> '$.stars' AS DOUBLE) BETWEEN 1 AND 5, false)"""
