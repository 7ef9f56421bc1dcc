"""DuckDB reference SQL for the queries in ``monitoring``, excluding the approximate ones."""

from starsift.plans.shared_sql import (
    IS_BLANK,
    DAY,
    LATEST_MESSAGES,
    MODEL_SCORES,
    REVIEWS_WITH_COMPLAINTS,
    REVIEWS_WITH_SENTIMENT,
    unpivot_labels_sql,
)
from starsift.schemas import COMPLAINTS

_SCORE_MATCH_COUNTS = """(
    SELECT *,
        (SELECT count(*) FROM review_sentiment s WHERE s.market = r.market AND s.id = r.id) AS sentiment,
        (SELECT count(*) FROM review_needs s WHERE s.market = r.market AND s.id = r.id) AS needs,
        (SELECT count(*) FROM review_complaints s WHERE s.market = r.market AND s.id = r.id) AS complaints
    FROM reviews r)"""

PENDING_REVIEWS = f"""
    SELECT market, id, date, product_id, sentiment = 0 AS lacks_sentiment, needs = 0 AS lacks_needs,
        complaints = 0 AS lacks_complaints, id IS NOT NULL AND NOT {IS_BLANK} AS scorable
    FROM {_SCORE_MATCH_COUNTS} WHERE sentiment * needs * complaints = 0"""

ENRICHMENT_COVERAGE = f"""
    SELECT market, isoyear({DAY})::INTEGER AS iso_year, week({DAY})::INTEGER AS iso_week, count(*) AS review_rows,
        count(*) FILTER (sentiment = 0) AS no_sentiment, count(*) FILTER (needs = 0) AS no_needs,
        count(*) FILTER (complaints = 0) AS no_complaints,
        count(*) FILTER (sentiment * needs * complaints > 0) AS complete_rows,
        sum(sentiment * needs * complaints)::BIGINT AS wide_rows
    FROM {_SCORE_MATCH_COUNTS} GROUP BY ALL"""

LOOKBACK_MISS_REPORT = f"""
    SELECT market, lookback_days, start_day, count(*) AS batch_reviews,
        count(*) FILTER (missed AND NOT stored) AS missed_new, count(*) FILTER (missed AND stored) AS missed_stored
    FROM (
        SELECT market, lookback_days, mark_day - lookback_days AS start_day,
            start_day IS NOT NULL AND coalesce({DAY} < start_day, true) AS missed,
            EXISTS (FROM reviews r WHERE r.market = m.market AND r.id = m.id) AS stored
        FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS lookback_days FROM {LATEST_MESSAGES}) m
        LEFT JOIN (SELECT market, max({DAY}) AS mark_day FROM reviews GROUP BY market) USING (market))
    GROUP BY ALL"""

REVIEW_EDIT_HISTORY = """
    WITH states AS (
        SELECT DISTINCT *, make_timestamp(epoch_us(published_at)) AS moment,
            to_json([title, review, stars::VARCHAR, deleted::VARCHAR, has_response::VARCHAR]) AS state
        FROM review_messages WHERE id IS NOT NULL),
    flagged AS (
        SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY market, id ORDER BY moment, message_id) AS opens
        FROM states),
    numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY market, id ORDER BY moment, message_id)::INTEGER AS revision
        FROM flagged)
    SELECT market, id, revision, min(moment) AS valid_from,
        lead(min(moment)) OVER (PARTITION BY market, id ORDER BY revision) AS valid_to,
        title, review, stars, deleted, has_response, count(*) AS messages
    FROM numbered GROUP BY market, id, revision, title, review, stars, deleted, has_response"""

SCORE_DRIFT = f"""
    WITH scored AS (
        SELECT label, left(date, 7) AS month, score, least(floor(10 * score), 9) AS bin
        FROM {unpivot_labels_sql(REVIEWS_WITH_COMPLAINTS, COMPLAINTS)} WHERE {DAY} IS NOT NULL AND score IS NOT NULL),
    months AS (SELECT label, month, count(*) AS scores, avg(score) AS mean_score FROM scored GROUP BY ALL),
    bins AS (
        SELECT *, coalesce(n, 0) / scores AS share,
            sum(coalesce(n, 0)) OVER (PARTITION BY label, bin) / sum(n) OVER (PARTITION BY label) AS usual
        FROM (SELECT *, unnest(range(10)) AS bin FROM months)
        LEFT JOIN (SELECT label, month, bin, count(*) AS n FROM scored GROUP BY ALL) USING (label, month, bin))
    SELECT label, month, scores, any_value(mean_score) AS mean_score, sum(abs(share - usual)) / 2 AS drift
    FROM bins GROUP BY label, month, scores"""

SCORER_AGREEMENT = f"""
    WITH pairs AS (
        SELECT label, score >= 0.5 AS actual, round(model_score, 9) AS model_score
        FROM {unpivot_labels_sql(REVIEWS_WITH_COMPLAINTS, COMPLAINTS)} JOIN {MODEL_SCORES} USING (review, label) WHERE score IS NOT NULL),
    grid AS (
        SELECT label, unnest(range(10, 100, 10))::INTEGER AS threshold_percent
        FROM (SELECT unnest({list(COMPLAINTS)}) AS label))
    SELECT label, threshold_percent,
        count(*) FILTER (actual AND predicted) AS true_pos, count(*) FILTER (NOT actual AND predicted) AS false_pos,
        count(*) FILTER (actual AND NOT predicted) AS false_neg,
        count(*) FILTER (NOT actual AND NOT predicted) AS true_neg,
        2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
    FROM (SELECT *, model_score >= threshold_percent / 100 AS predicted FROM grid LEFT JOIN pairs USING (label))
    GROUP BY label, threshold_percent"""

STAR_SENTIMENT_AGREEMENT = f"""
    SELECT market, stars,
        CASE WHEN sentiment_score >= 0.25 THEN 'positive' WHEN sentiment_score <= -0.25 THEN 'negative'
             WHEN sentiment_magnitude >= 1 THEN 'mixed' ELSE 'neutral' END AS tone,
        count(*) AS pairs, count(*) / sum(count(*)) OVER (PARTITION BY market, stars) AS share
    FROM {REVIEWS_WITH_SENTIMENT} WHERE sentiment_score IS NOT NULL GROUP BY market, stars, tone"""
