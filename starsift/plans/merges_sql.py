"""DuckDB reference SQL for the queries in ``merges``."""

from starsift.plans.shared_sql import (
    LATEST_MESSAGES,
    REVIEW_COLUMNS,
    REVIEWS_AFTER_MESSAGES,
    upsert_sql,
)
from starsift.schemas import COMPLAINTS, NEEDS, REVIEW_FIELDS, SENTIMENT_MEASURES
from starsift.sources.dataset import KEYED_TABLES

_NORMALIZED_TOPICS = "(SELECT *, trim(regexp_replace(lower(label), '[^a-z0-9]+', '_', 'g'), '_') AS name FROM staging_topics)"
_EVOLVED_COMPLAINT_COLUMNS = (*COMPLAINTS, "app_crash", "gift_card")
_NON_CONFLICTING_SENTIMENT = """(
    FROM (SELECT DISTINCT * FROM staging_sentiment WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY market, id) = 1)"""


def _pivot_sql(column_names: tuple[str, ...]) -> str:
    return ", ".join(
        f"""max(score) FILTER (name = '{name}') AS "{name}" """ for name in column_names
    )


def _merge_label_sql(name: str) -> str:
    update_condition = f"b.id IS NOT NULL AND '{name}' IN (SELECT name FROM accepted)"
    return (
        f'CASE WHEN {update_condition} THEN b."{name}" ELSE s."{name}" END AS "{name}"'
    )


UPSERT_REVIEWS = f"FROM {REVIEWS_AFTER_MESSAGES}"

STAGING_OVERWRITE = f"SELECT {REVIEW_COLUMNS} FROM {LATEST_MESSAGES}"

TABLE_REPLACE = f"SELECT {REVIEW_COLUMNS} FROM reviews"

UPSERT_SENTIMENT = f"FROM {upsert_sql('review_sentiment', _NON_CONFLICTING_SENTIMENT, SENTIMENT_MEASURES)}"

UPSERT_TOPICS = f"""
    WITH accepted AS (
        FROM {_NORMALIZED_TOPICS} WHERE topic_table = 'complaints' AND id IS NOT NULL AND name NOT IN ('', 'id', 'market'))
    SELECT market, id, {", ".join(map(_merge_label_sql, _EVOLVED_COMPLAINT_COLUMNS))}
    FROM (SELECT *, NULL::DOUBLE AS app_crash, NULL::DOUBLE AS gift_card FROM review_complaints) s
    FULL JOIN (SELECT market, id, {_pivot_sql(_EVOLVED_COMPLAINT_COLUMNS)} FROM accepted GROUP BY market, id) b USING (market, id)"""

TOPIC_PIVOT = f"""
    SELECT market, id, {_pivot_sql(NEEDS)} FROM {_NORMALIZED_TOPICS}
    WHERE topic_table = 'needs' AND id IS NOT NULL GROUP BY market, id"""

DISTINCT_LABELS = f"""
    SELECT topic_table, label, name AS column_name,
        CASE WHEN name IS NULL OR name IN ('', 'id', 'market') THEN 'unusable'
             WHEN count(*) OVER (PARTITION BY topic_table, name) > 1 THEN 'shared' ELSE 'ok' END AS status,
        count(*) AS row_count
    FROM {_NORMALIZED_TOPICS} GROUP BY topic_table, label, name"""

DEDUP_REVIEWS = f"""
    SELECT {REVIEW_COLUMNS}, count(*) OVER (PARTITION BY market, id) AS copies FROM reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market, id
        ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ("date", *REVIEW_FIELDS))}) = 1"""

_FIELD_CHANGED_EXPRS = {
    name: f"bool_or(r.id IS NOT NULL AND r.{name} IS DISTINCT FROM m.{name})"
    for name in REVIEW_FIELDS
}

MERGE_CHANGE_REPORT = f"""
    SELECT market, id,
        CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed_fields != '' THEN 'update' ELSE 'unchanged' END AS action,
        stored_rows, changed_fields, nulled_fields
    FROM (
        SELECT m.market, m.id, count(r.id) AS stored_rows,
            concat_ws(',', {", ".join(f"CASE WHEN {expr} THEN '{name}' END" for name, expr in _FIELD_CHANGED_EXPRS.items())})
                AS changed_fields,
            {" + ".join(f"({expr} AND count(m.{name}) = 0)::INTEGER" for name, expr in _FIELD_CHANGED_EXPRS.items())}
                AS nulled_fields
        FROM {LATEST_MESSAGES} m LEFT JOIN reviews r ON r.market = m.market AND r.id = m.id GROUP BY m.market, m.id)"""

KEY_INTEGRITY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, market, sum(copies)::BIGINT AS row_count,
        coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows, count(id) AS ids,
        count(id) FILTER (copies > 1) AS repeated_ids, count(id) FILTER (variants > 1) AS conflicting_ids,
        count(id) FILTER (known IS NULL) AS orphan_ids
    FROM (SELECT market, id, sum(n) AS copies, count(*) AS variants
          FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY market, id)
    LEFT JOIN (SELECT DISTINCT market, id, true AS known FROM reviews) USING (market, id)
    GROUP BY market""" for table in KEYED_TABLES)
