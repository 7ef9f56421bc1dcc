"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL defines each query's expected result with ordinary joins and window functions, favoring
clarity over scalability. It expects each table to be registered as a view with the same name.
"""

from collections.abc import Iterable, Sequence

from starsift.functions.privacy import REDACTION_RULES
from starsift.schemas import COMPLAINTS, NEEDS, RECORD, REVIEW_FIELDS, REVIEWS, WIDE


def columns(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def parse_day_sql(date_expr: str = "date") -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    is_valid = f"regexp_full_match({date_expr}, '{pattern}') AND {date_expr} >= '0001'"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST(left({date_expr}, 10) AS DATE) END)"


def to_utc_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def tokens(text_expr: str = "review") -> str:
    return rf"regexp_extract_all(lower({text_expr}), '\p{{L}}+')"


def redacted(text_expr: str, rules: Sequence = REDACTION_RULES) -> str:
    for rule in rules:
        text_expr = (
            f"regexp_replace({text_expr}, '{rule.pattern}', '[{rule.kind}]', 'g')"
        )
    return text_expr


def word_overlap_sql(topic: str) -> str:
    """Build SQL for a topic's word overlap score. Requires a ``words`` column with the review's tokens."""
    topic_tokens = f"list_distinct({tokens(repr(topic))})"
    return f"(len(list_intersect({topic_tokens}, words)) / len({topic_tokens}))"


def unpivot_labels_sql(source: str, labels: Sequence[str]) -> str:
    """Build SQL that unpivots label columns into ``label`` and ``score``, one row per input row and label."""
    queries = (
        f"""SELECT *, '{label}' AS label, "{label}" AS score FROM {source}"""
        for label in labels
    )
    return f"({' UNION ALL '.join(queries)})"


def upsert_sql(
    target: str,
    batch: str,
    update_columns: Sequence[str],
    preserved_columns: Sequence[str] = (),
) -> str:
    """Build SQL for the result of upserting ``batch`` into ``target``. ``batch`` must have one row per key."""
    column_exprs = {name: f's."{name}"' for name in preserved_columns}
    column_exprs |= {
        name: f'CASE WHEN b.id IS NULL THEN s."{name}" ELSE b."{name}" END'
        for name in update_columns
    }
    select_list = ", ".join(
        f'{column_exprs[name]} AS "{name}"' for name in column_exprs
    )
    return f"""(
        SELECT coalesce(s.market, b.market) AS market, coalesce(s.id, b.id) AS id, {select_list}
        FROM {target} s FULL JOIN {batch} b ON s.market = b.market AND s.id = b.id)"""


DAY = parse_day_sql()
IS_BLANK = r"(review IS NULL OR regexp_full_match(review, '[ \t\n\v\f\r]*'))"
REVIEW_COLUMNS = columns(REVIEWS.names)
IS_TRACKED = "EXISTS (FROM tracked_products t WHERE t.market = p.market AND t.product_id = p.product_id)"

LATEST_MESSAGES = """(
    FROM review_messages WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, id ORDER BY published_at DESC, message_id DESC) = 1)"""
REVIEWS_AFTER_MESSAGES = upsert_sql("reviews", LATEST_MESSAGES, REVIEW_FIELDS)

PAGES = """(
    SELECT *,
        CASE WHEN status IS DISTINCT FROM 200 THEN 'failed'
             WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
               OR json_type(document, '$.reviews') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
             WHEN json_array_length(document, '$.reviews') > 0 THEN 'ok'
             ELSE 'empty' END AS state
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM review_pages))"""
TRACKED_PAGES = f"(FROM {PAGES} p WHERE {IS_TRACKED})"


def loadable_pages_sql(pages: str) -> str:
    """Build SQL that selects each fetch's pages preceding its first missing or non-OK page."""
    return f"""(
        FROM {pages} WHERE state = 'ok' AND page >= 1
        QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY page) = page)"""


def records(pages: str) -> str:
    """Build SQL that parses OK pages into typed records."""
    field_exprs = ", ".join(
        f"""CASE WHEN json_type(record, '$.{field.name}') NOT IN ('OBJECT', 'ARRAY')
                 THEN TRY_CAST(record ->> '$.{field.name}' AS {field.dataType.simpleString()}) END AS {field.name}"""
        for field in RECORD
    )
    return f"""(
        SELECT fetch_id, page, fetched_at, market, requested_product, pos::INTEGER AS pos, record, {field_exprs}
        FROM (
            SELECT fetch_id, page, fetched_at, market, product_id AS requested_product,
                unnest(elements) AS record, unnest(range(len(elements))) AS pos
            FROM (SELECT *, json_extract(document, '$.reviews[*]') AS elements FROM {pages} WHERE state = 'ok')))"""


def latest_records_sql(source: str) -> str:
    return f"""(
        FROM {source} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY market, id
            ORDER BY date DESC NULLS LAST, fetched_at DESC, fetch_id DESC, page DESC, pos DESC) = 1)"""


def latest_texts_sql(reviews: str = "reviews", selection: str = "true") -> str:
    """Build SQL for the latest non-blank text per key among the selected rows, with its tokens as ``words``."""
    return f"""(
        SELECT market, id, review, {tokens()} AS words FROM {reviews}
        WHERE ({selection}) AND id IS NOT NULL AND NOT {IS_BLANK}
        QUALIFY row_number() OVER (PARTITION BY market, id ORDER BY date DESC NULLS LAST, review DESC) = 1)"""


def sentence_values(source: str) -> str:
    """Build SQL for one row per distinct review text and sentence, with its ``words`` and lexicon score ``value``."""
    return rf"""(
        WITH parts AS (
            SELECT review, regexp_split_to_array(review, '[.!?\n]') AS parts FROM (SELECT DISTINCT review FROM {source})),
        sentences AS (
            SELECT review, unnest(range(len(parts))) AS sentence, {tokens("unnest(parts)")} AS words FROM parts),
        uses AS (
            SELECT *, lag(word) OVER (PARTITION BY text_hash, sentence ORDER BY place) AS previous
            FROM (SELECT md5(review) AS text_hash, sentence, unnest(words) AS word, unnest(range(len(words))) AS place
                  FROM sentences)),
        hits AS (
            SELECT text_hash, sentence,
                avg(CASE WHEN previous IN ('not', 'no', 'never') THEN -weight ELSE weight END) AS value
            FROM uses JOIN sentiment_lexicon USING (word) GROUP BY ALL)
        SELECT review, words, value
        FROM sentences s LEFT JOIN hits h ON h.text_hash = md5(review) AND h.sentence = s.sentence)"""


def with_sentiment_sql(source: str) -> str:
    """Build SQL that adds the lexicon's score and magnitude to ``source``. Both are null for blank reviews."""
    return f"""(
        WITH unscored AS MATERIALIZED (FROM {source})
        FROM unscored LEFT JOIN (
            SELECT review, round(coalesce(avg(value), 0), 9) AS sentiment_score,
                round(coalesce(sum(abs(value)), 0), 9) AS sentiment_magnitude
            FROM {sentence_values("unscored")} GROUP BY review HAVING NOT {IS_BLANK}) USING (review))"""


# Scores from the stored linear model for each distinct review text and complaint label.
MODEL_SCORES = f"""(
    SELECT review, label, 1 / (1 + exp(-coalesce(sum(weight), 0))) AS model_score
    FROM (SELECT review, token, unnest({list(COMPLAINTS)}) AS label
          FROM (SELECT review, unnest(list_append(list_distinct({tokens()}), '<bias>')) AS token
                FROM (SELECT DISTINCT review FROM reviews WHERE NOT {IS_BLANK})))
    LEFT JOIN topic_model USING (label, token) GROUP BY review, label)"""


def wide(
    reviews: str = "reviews",
    sentiment: str = "review_sentiment",
    needs: str = "review_needs",
    complaints: str = "review_complaints",
) -> str:
    return f"""(
        SELECT country_merge AS country, {columns(WIDE.names[1:])}
        FROM {reviews} r JOIN {sentiment} s USING (market, id) JOIN {needs} n USING (market, id)
        JOIN {complaints} c USING (market, id) JOIN markets USING (market))"""


WIDE_BY_LABEL = f"(WITH wide AS MATERIALIZED {wide()} FROM {unpivot_labels_sql('wide', NEEDS + COMPLAINTS)})"
REVIEWS_WITH_COMPLAINTS = "(FROM reviews JOIN review_complaints USING (market, id))"
REVIEWS_WITH_SENTIMENT = "(FROM reviews JOIN review_sentiment USING (market, id))"
