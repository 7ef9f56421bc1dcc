"""Check that approximate results stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from starsift.operators.quantiles import approx_weighted_percentiles
from starsift.plans import shared_sql as sql
from starsift.plans.ingest import approx_distinct_reviews
from starsift.plans.insights import approx_frequent_phrases
from starsift.plans.monitoring import approx_arrival_lag, approx_sentiment_quantiles
from tests.support import run_sql, values


@pytest.fixture(params=["awkward", "large"])
def folder(request, data_dir, awkward):
    return data_dir / "sf0.1" if request.param == "large" else awkward


def exact(folder, query):
    """Run the reference query and return each row's last column, keyed by its other columns."""
    rows = (tuple(row.values()) for row in run_sql(folder, query).to_pylist())
    return {row[:-1]: row[-1] for row in rows}


def assert_percentiles(estimates, groups, num_percentiles, rank_error):
    assert len(estimates) == len(groups) * num_percentiles > 0
    for *group, percent, n, estimate in estimates:
        sorted_values = sorted(groups[tuple(group)])
        below = bisect_left(sorted_values, estimate)
        at_or_below = bisect_right(sorted_values, estimate)
        assert n == len(sorted_values)
        assert below < at_or_below
        assert (
            below <= (percent / 100 + rank_error) * n
            and at_or_below >= (percent / 100 - rank_error) * n
        )


def test_sentiment_percentiles(spark, folder):
    measures = sql.unpivot_labels_sql(
        sql.REVIEWS_WITH_SENTIMENT, ["sentiment_score", "sentiment_magnitude"]
    )
    groups = exact(
        folder,
        f"SELECT market, store, label, list(score) FROM {measures} WHERE score NOTNULL GROUP BY ALL",
    )
    assert_percentiles(
        values(approx_sentiment_quantiles(spark, folder)), groups, 5, 0.0025
    )


def test_weighted_percentiles_without_ties(spark):
    rng = random.Random(0)
    rows = [
        ("all", rng.random() ** weight, weight)
        for weight in rng.choices([1, 2, 3, 37], k=30_000)
    ]
    weighted_df = spark.createDataFrame(
        rows, "group string, value double, weight bigint"
    )
    estimates = approx_weighted_percentiles(
        weighted_df, ["group"], "value", "weight", [1, 10, 50, 99, 100]
    )
    expanded_values = [value for _, value, weight in rows for _ in range(weight)]
    assert_percentiles(values(estimates), {("all",): expanded_values}, 5, 0.0025)


def test_arrival_lag(spark, folder):
    groups = exact(
        folder,
        f"""SELECT store, list(floor((epoch_us(published_at) - epoch_us(TRY_CAST(date AS TIMESTAMP))) / 1e6))
            FROM (FROM review_messages ANTI JOIN reviews USING (market, id) WHERE id IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY market, id ORDER BY published_at, message_id) = 1)
            WHERE {sql.DAY} IS NOT NULL GROUP BY store""",
    )
    assert_percentiles(values(approx_arrival_lag(spark, folder)), groups, 4, 0.001)


def test_distinct_reviews(spark, folder):
    expected = exact(
        folder,
        f"""SELECT market, {sql.to_utc_sql("fetched_at")}::DATE AS day, [count(*), count(DISTINCT id)]
            FROM {sql.records(sql.PAGES)} WHERE id IS NOT NULL GROUP BY GROUPING SETS ((market, day), (market))""",
    )
    estimates = values(approx_distinct_reviews(spark, folder))
    assert len(estimates) == len(expected)
    for market, day, record_count, distinct_count in estimates:
        assert record_count == expected[market, day][0]
        assert distinct_count == pytest.approx(expected[market, day][1], rel=0.03)


def test_frequent_phrases(spark, folder):
    counts = exact(
        folder,
        f"""SELECT market, phrase, [count(*), sum(count(*)) OVER (PARTITION BY market)::BIGINT] FROM (
                SELECT market,
                    unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
                FROM (SELECT market, {sql.tokens()} AS words FROM reviews WHERE stars <= 2))
            GROUP BY market, phrase""",
    )
    estimates = {
        (market, phrase): rest
        for market, phrase, *rest in values(approx_frequent_phrases(spark, folder))
    }
    assert (
        estimates.keys()
        >= {key for key, (count, total) in counts.items() if count >= 0.002 * total}
        != set()
    )
    for key, (estimate, total) in estimates.items():
        count, expected_total = counts[key]
        assert total == expected_total
        assert count >= 0.001 * total and abs(estimate - count) <= 0.0005 * total
