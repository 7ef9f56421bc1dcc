"""DuckDB reference SQL for the exact (non-approximate) queries in ``insights``."""

from starsift.plans.shared_sql import (
    DAY,
    WIDE_BY_LABEL,
    REVIEWS_WITH_COMPLAINTS,
    REVIEWS_WITH_SENTIMENT,
    unpivot_labels_sql,
    columns,
    sentence_values,
    tokens,
    wide,
)
from starsift.schemas import COMPLAINTS, NEEDS

RATING_ROLLUP = """
    SELECT (3 - bit_count(grouping(market, store, product_id)))::INTEGER AS depth, market, store, product_id,
        count(*) AS row_count, count(*) FILTER (stars <= 2) AS low_rows, count(*) FILTER (stars >= 4) AS high_rows,
        count(*) FILTER (deleted) AS deleted_rows, avg(stars) AS mean_stars,
        count(*) FILTER (has_response) / nullif(count(*), 0) AS reply_share
    FROM reviews GROUP BY ROLLUP (market, store, product_id)"""

ROLLING_PRODUCT_RATING = f"""
    SELECT DISTINCT market, product_id, review_day,
        count(*) OVER (PARTITION BY market, product_id, review_day) AS day_rows,
        count(*) OVER recent AS rows_28d, avg(stars) OVER recent AS stars_28d,
        avg(stars) OVER (PARTITION BY market, product_id ORDER BY review_day) AS stars_to_date
    FROM (SELECT *, {DAY} AS review_day FROM reviews)
    WHERE product_id IS NOT NULL AND stars IS NOT NULL AND review_day IS NOT NULL
    WINDOW recent AS (
        PARTITION BY market, product_id ORDER BY review_day RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)"""

RELEASE_RATING_CHANGE = rf"""
    SELECT *, lag(mean_stars) OVER releases AS previous_stars, lag(mean_score) OVER releases AS previous_score
    FROM (
        SELECT market, product_id, split_part(version, '.', 1)::INTEGER AS major,
            split_part(version, '.', 2)::INTEGER AS minor, count(*) AS pairs, avg(stars) AS mean_stars,
            avg(sentiment_score) AS mean_score
        FROM {REVIEWS_WITH_SENTIMENT}
        WHERE product_id IS NOT NULL AND regexp_full_match(version, '[0-9]{{1,9}}(\.[0-9]{{1,9}}){{1,2}}') GROUP BY ALL)
    WINDOW releases AS (PARTITION BY market, product_id ORDER BY major, minor)"""

_MOST_NEGATIVE_ORDER = "sentiment_score, sentiment_magnitude DESC NULLS LAST, date DESC NULLS LAST, id, review NULLS LAST"

UNANSWERED_NEGATIVE_REVIEWS = f"""
    SELECT market, product_id,
        row_number() OVER (PARTITION BY market, product_id ORDER BY {_MOST_NEGATIVE_ORDER})::INTEGER AS place,
        id, date, review, sentiment_score, sentiment_magnitude
    FROM (
        FROM {REVIEWS_WITH_SENTIMENT} WHERE deleted IS NOT TRUE AND has_response IS NOT TRUE AND sentiment_score <= -0.25
        QUALIFY row_number() OVER (PARTITION BY market, product_id, id ORDER BY {_MOST_NEGATIVE_ORDER}) = 1)
    QUALIFY place <= 20"""

REPLY_EFFECT = """
    SELECT market, count(*) AS replied, count(*) FILTER (change > 0) AS raised, count(*) FILTER (change < 0) AS lowered,
        count(*) FILTER (change = 0) AS unchanged, avg(change) AS mean_change
    FROM (
        SELECT market, list(stars ORDER BY published_at, message_id) AS ratings,
            list_position(list(has_response ORDER BY published_at, message_id), true) AS reply,
            ratings[-1] - ratings[reply - 1] AS change
        FROM (SELECT DISTINCT * FROM review_messages WHERE id IS NOT NULL AND stars IS NOT NULL) GROUP BY market, id)
    WHERE reply > 1 GROUP BY market"""

COUNTRY_WEEKLY_SCORECARD = f"""
    SELECT country, store, isoyear({DAY})::INTEGER AS iso_year, week({DAY})::INTEGER AS iso_week,
        count(*) AS row_count, avg(stars) AS mean_stars, avg(sentiment_score) AS mean_score,
        avg(sentiment_magnitude) AS mean_magnitude, count(*) FILTER (greatest({columns(NEEDS)}) >= 0.5) AS need_rows,
        count(*) FILTER (greatest({columns(COMPLAINTS)}) >= 0.5) AS complaint_rows
    FROM {wide()} GROUP BY ALL"""

TOPIC_MONTHLY_SHARE = f"""
    WITH shares AS (
        SELECT country, left(date, 7) AS month, label,
            CASE WHEN label IN {NEEDS} THEN 'needs' ELSE 'complaints' END AS topic_table,
            count(*) AS scores, count(*) FILTER (score >= 0.5) AS mentions, mentions / scores AS share
        FROM {WIDE_BY_LABEL} WHERE {DAY} IS NOT NULL AND score IS NOT NULL GROUP BY country, month, label)
    SELECT s.*, p.share AS previous_share FROM shares s LEFT JOIN shares p
        ON p.country = s.country AND p.label = s.label
        AND (p.month || '-01')::DATE + INTERVAL 1 MONTH = (s.month || '-01')::DATE"""

TOPIC_IMPACT = f"""
    SELECT country, label, count(*) FILTER (score >= 0.5) AS rows_with, count(*) FILTER (score < 0.5) AS rows_without,
        avg(stars) FILTER (score >= 0.5) AS stars_with, avg(stars) FILTER (score < 0.5) AS stars_without,
        avg(sentiment_score) FILTER (score >= 0.5) AS sentiment_with,
        avg(sentiment_score) FILTER (score < 0.5) AS sentiment_without
    FROM {WIDE_BY_LABEL} GROUP BY country, label"""

COMPLAINT_SPIKES = f"""
    WITH days AS (
        SELECT market, label, {DAY} AS review_day, count(*) AS mentions
        FROM {unpivot_labels_sql(REVIEWS_WITH_COMPLAINTS, COMPLAINTS)} WHERE score >= 0.5 AND {DAY} IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (earlier), earlier / 28 AS baseline, mentions >= 5 AND 28 * mentions >= 3 * earlier AS spike
    FROM (
        SELECT *, (SELECT coalesce(sum(mentions), 0) FROM days e
                   WHERE e.market = d.market AND e.label = d.label
                   AND e.review_day BETWEEN d.review_day - 28 AND d.review_day - 1) AS earlier
        FROM days d)"""

VERSION_TOP_COMPLAINTS = f"""
    SELECT market, product_id, version,
        row_number() OVER (PARTITION BY market, product_id, version ORDER BY mentions DESC, label)::INTEGER AS place,
        label, mentions, mentions / pairs AS share
    FROM (SELECT market, product_id, version, label, count(*) FILTER (score >= 0.5) AS mentions, count(*) AS pairs
          FROM {unpivot_labels_sql(REVIEWS_WITH_COMPLAINTS, COMPLAINTS)} GROUP BY ALL)
    WHERE mentions > 0 QUALIFY place <= 3"""

NEED_COMPLAINT_OVERLAP = "WITH pairs AS MATERIALIZED (FROM review_needs JOIN review_complaints USING (market, id))"
NEED_COMPLAINT_OVERLAP += " UNION ALL ".join(
    f"""
    SELECT '{need}' AS need, '{complaint}' AS complaint, count(*) AS pairs,
        count(*) FILTER ({need} >= 0.5) AS need_mentions, count(*) FILTER ("{complaint}" >= 0.5) AS complaint_mentions,
        count(*) FILTER ({need} >= 0.5 AND "{complaint}" >= 0.5) AS joint_mentions,
        joint_mentions * count(*) / nullif(need_mentions * complaint_mentions, 0) AS lift
    FROM pairs WHERE {need} IS NOT NULL AND "{complaint}" IS NOT NULL"""
    for need in NEEDS
    for complaint in COMPLAINTS
)

SENTENCE_TOPIC_SENTIMENT = f"""
    SELECT market, label, count(*) AS sentences, count(value) AS valued_sentences, round(avg(value), 9) AS mean_value
    FROM (SELECT market, value, unnest(list_intersect({list(COMPLAINTS)}, words)) AS label
          FROM reviews JOIN {sentence_values("reviews")} USING (review))
    GROUP BY market, label"""

UNCOVERED_COMPLAINT_PHRASES = f"""
    WITH low AS (
        SELECT {tokens()} AS words, coalesce(greatest(n.best, c.best), 0) < 0.5 AS uncovered
        FROM reviews
        JOIN (SELECT market, id, max(greatest({columns(NEEDS)})) AS best FROM review_needs GROUP BY ALL) n
            USING (market, id)
        JOIN (SELECT market, id, max(greatest({columns(COMPLAINTS)})) AS best FROM review_complaints GROUP BY ALL) c
            USING (market, id)
        WHERE stars <= 2),
    phrases AS (
        SELECT phrase, count(*) FILTER (uncovered) AS uncovered_rows, count(*) AS low_rows,
            uncovered_rows / (low_rows + 10) AS score
        FROM (SELECT uncovered,
                  unnest(list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS phrase
              FROM low)
        GROUP BY phrase HAVING uncovered_rows > 0)
    SELECT row_number() OVER (ORDER BY score DESC, phrase)::INTEGER AS place, * FROM phrases QUALIFY place <= 50"""
