"""DuckDB reference SQL for the queries in ``selections``."""

from starsift.functions.privacy import REDACTION_RULES
from starsift.plans.shared_sql import DAY, IS_TRACKED, REVIEW_COLUMNS, redacted
from starsift.schemas import TEXT_FIELDS

_CALENDAR = f"{DAY} AS review_day, isoyear({DAY})::INTEGER AS iso_year, week({DAY})::INTEGER AS iso_week"

TABLE_SCAN = f"SELECT {REVIEW_COLUMNS} FROM reviews"

PRODUCT_FILTER = f"{TABLE_SCAN} p WHERE {IS_TRACKED}"

START_DATE_FILTER = f"{TABLE_SCAN} WHERE {DAY} >= DATE '2025-01-11'"

ISOWEEK_FILTER = f"{TABLE_SCAN} WHERE week({DAY}) = 1"

DAY_FILTER = f"{TABLE_SCAN} WHERE {DAY} = DATE '2024-12-30'"

REVIEW_DAY = f"SELECT market, id, date, {_CALENDAR} FROM reviews"

EXPORT_WEEK_REVIEWS = f"""
    SELECT {REVIEW_COLUMNS}, {_CALENDAR} FROM reviews p
    WHERE {DAY} BETWEEN DATE '2024-12-30' AND DATE '2025-01-05' AND {IS_TRACKED}"""

PII_REDACT = f"""
    SELECT * REPLACE ({", ".join(f"{redacted(f'r.{name}')} AS {name}" for name in TEXT_FIELDS)}),
        {" OR ".join(f"({redacted(f'r.{name}')} IS DISTINCT FROM r.{name})" for name in TEXT_FIELDS)} AS redacted
    FROM ({TABLE_SCAN}) r"""

PII_AUDIT = " UNION ALL ".join(
    f"""
    SELECT market, '{name}' AS column_name, '{rule.kind}' AS kind,
        coalesce(sum(found), 0)::BIGINT AS match_count, count(*) FILTER (found > 0) AS rows_affected
    FROM (SELECT market, len(regexp_extract_all({redacted(name, REDACTION_RULES[:index])}, '{rule.pattern}')) AS found
          FROM reviews)
    GROUP BY market"""
    for name in TEXT_FIELDS
    for index, rule in enumerate(REDACTION_RULES)
)
