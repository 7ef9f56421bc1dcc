"""Per-country reports on the wide table, computed from its four source tables without materializing it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_day
from starsift.operators.filters import with_calendar
from starsift.operators.pairing import (
    join_aggregates,
    aggregate_reviews,
    unpivot_sql,
    aggregate_sentiment,
    aggregate_topics,
    aggregate_by,
)
from starsift.schemas import COMPLAINTS, NEEDS

# (label, its topic table, row count column of the other topic table, which gives the join fan-out)
_LABELS = [
    *((label, "needs", "complaints_rows") for label in NEEDS),
    *((label, "complaints", "needs_rows") for label in COMPLAINTS),
]


def weekly_scorecard(
    reviews: DataFrame,
    sentiment: DataFrame,
    needs: DataFrame,
    complaints: DataFrame,
    markets: DataFrame,
) -> DataFrame:
    """Summarize volume, rating, sentiment and rows with any need or complaint per country, store and ISO week."""
    group_columns = ["store", "iso_year", "iso_week"]
    key_stats = _aggregate_wide_inputs(
        with_calendar(reviews), sentiment, needs, complaints, markets, *group_columns
    ).selectExpr(
        "*",
        "sentiment_rows * needs_rows * complaints_rows AS per_review_row",
        "review_rows * needs_rows * complaints_rows AS per_score_row",
    )
    return aggregate_by(
        key_stats,
        ["country", *group_columns],
        "sum(review_rows * per_review_row) AS row_count",
        "try_divide(sum(star_sum * per_review_row), sum(star_count * per_review_row)) AS mean_stars",
        "try_divide(sum(score_sum * per_score_row), sum(score_count * per_score_row)) AS mean_score",
        "try_divide(sum(magnitude_sum * per_score_row), sum(magnitude_count * per_score_row)) AS mean_magnitude",
        "sum(review_rows * sentiment_rows * needs_mentioning * complaints_rows) AS need_rows",
        "sum(review_rows * sentiment_rows * needs_rows * complaints_mentioning) AS complaint_rows",
    )


def monthly_topic_shares(
    reviews: DataFrame,
    sentiment: DataFrame,
    needs: DataFrame,
    complaints: DataFrame,
    markets: DataFrame,
) -> DataFrame:
    """Compute the share of scored reviews mentioning each topic per country and month, with the prior month's share."""
    month = F.trunc(review_day(), "month").alias("first_day")
    monthly_counts = aggregate_by(
        _aggregate_wide_inputs(reviews, sentiment, needs, complaints, markets, month),
        ["country", "first_day"],
        *(
            f"sum(review_rows * sentiment_rows * {fanout_column} * {label}_{metric}) AS {label}_{metric}"
            for label, _, fanout_column in _LABELS
            for metric in ("scores", "mentions")
        ),
    )
    label_exprs = (
        f"'{label}', '{table}', {label}_scores, {label}_mentions"
        for label, table, _ in _LABELS
    )
    shares = (
        monthly_counts.selectExpr(
            "country",
            "first_day",
            unpivot_sql("label, topic_table, scores, mentions", label_exprs),
        )
        .filter("first_day IS NOT NULL AND scores > 0")
        .selectExpr("*", "mentions / scores AS share")
    )
    month_window = Window.partitionBy("country", "label").orderBy("first_day")
    is_consecutive = F.lag("first_day").over(month_window) == F.add_months(
        "first_day", -1
    )
    return shares.withColumn(
        "previous_share", F.when(is_consecutive, F.lag("share").over(month_window))
    ).selectExpr(
        "country",
        "left(string(first_day), 7) AS month",
        "* EXCEPT (country, first_day)",
    )


def topic_impact(
    reviews: DataFrame,
    sentiment: DataFrame,
    needs: DataFrame,
    complaints: DataFrame,
    markets: DataFrame,
) -> DataFrame:
    """Compare the rating and sentiment of reviews with and without a mention of each topic, per country."""
    count_columns = [
        f"{label}_{metric}"
        for label, _, _ in _LABELS
        for metric in ("scores", "mentions")
    ]
    # Most reviews share a mention pattern, so pre-aggregate by pattern before unpivoting each into 19 rows.
    patterns = aggregate_by(
        _aggregate_wide_inputs(reviews, sentiment, needs, complaints, markets),
        ["country", "needs_rows", "complaints_rows", *count_columns],
        "sum(review_rows * sentiment_rows) AS pairs",
        "sum(star_count * sentiment_rows) AS star_count",
        "sum(star_sum * sentiment_rows) AS star_sum",
        "sum(score_count * review_rows) AS score_count",
        "sum(score_sum * review_rows) AS score_sum",
    )
    label_exprs = (
        f"'{label}', {label}_mentions * {fanout_column}, ({label}_scores - {label}_mentions) * {fanout_column}"
        for label, _, fanout_column in _LABELS
    )
    unpivoted = patterns.selectExpr(
        "*", unpivot_sql("label, n_with, n_without", label_exprs)
    )
    cohorts = ("with", "without")
    return aggregate_by(
        unpivoted,
        ["country", "label"],
        *(f"sum(pairs * n_{cohort}) AS rows_{cohort}" for cohort in cohorts),
        *(
            f"try_divide(sum(star_sum * n_{cohort}), sum(star_count * n_{cohort})) AS stars_{cohort}"
            for cohort in cohorts
        ),
        *(
            f"try_divide(sum(score_sum * n_{cohort}), sum(score_count * n_{cohort})) AS sentiment_{cohort}"
            for cohort in cohorts
        ),
    )


def _aggregate_wide_inputs(
    reviews: DataFrame,
    sentiment: DataFrame,
    needs: DataFrame,
    complaints: DataFrame,
    markets: DataFrame,
    *group_columns: str | Column,
) -> DataFrame:
    key_stats = join_aggregates(
        aggregate_reviews(reviews, *group_columns),
        aggregate_sentiment(sentiment),
        aggregate_topics(complaints, "complaints", COMPLAINTS),
        aggregate_topics(needs, "needs", NEEDS),
    )
    return key_stats.join(
        markets.selectExpr("market", "country_merge AS country"), "market"
    )
