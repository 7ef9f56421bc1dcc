"""Ratings and sentiment by product, release and store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import review_day
from starsift.operators.pairing import (
    aggregate_per_review,
    aggregate_reviews,
    unpivot_sql,
    aggregate_sentiment,
    aggregate_by,
)
from starsift.operators.quantiles import approx_weighted_percentiles
from starsift.schemas import KEY_COLUMNS, SENTIMENT_MEASURES

# Scores at least this far from 0 are positive or negative. The rest are mixed if they reach the magnitude threshold.
POLARITY_THRESHOLD = 0.25
MIXED_MAGNITUDE_THRESHOLD = 1.0

_SENTIMENT_CLASSES = ("positive", "negative", "mixed", "neutral")
_RELEASE_PATTERN = r"\A([0-9]{1,9})\.([0-9]{1,9})(?:\.[0-9]{1,9})?\z"


def rating_rollup(reviews: DataFrame) -> DataFrame:
    """Roll up ratings and reply rates by product (``depth`` 3), store (2) and market (1), with a grand total (0)."""
    levels = ["market", "store", "product_id"]
    # Derive subtotals from the product totals, so that each review is aggregated once rather than four times.
    product_totals = aggregate_by(
        reviews,
        levels,
        "count(*) AS row_count",
        "count_if(stars <= 2) AS low_rows",
        "count_if(stars >= 4) AS high_rows",
        "count_if(deleted) AS deleted_rows",
        "count_if(has_response) AS replies",
        "count(stars) AS star_count",
        "sum(stars) AS star_sum",
    )
    measures = [
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ("row_count", "low_rows", "high_rows", "deleted_rows")
        ),
        "try_divide(double(sum(star_sum)), sum(star_count)) AS mean_stars",
        "sum(replies) / sum(row_count) AS reply_share",
    ]
    subtotals = product_totals.groupingSets(
        [levels, levels[:2], levels[:1]], *levels
    ).agg(F.expr("3 - bit_count(grouping_id()) AS depth"), *map(F.expr, measures))
    rollup = subtotals.unionByName(
        aggregate_by(product_totals, [], "0 AS depth", *measures),
        allowMissingColumns=True,
    )
    return rollup.selectExpr("depth", "* EXCEPT (depth)")


def rolling_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each product's 28-day rolling and cumulative mean rating for every day with a rated review."""
    rated = reviews.filter("product_id IS NOT NULL AND stars IS NOT NULL").withColumn(
        "review_day", review_day()
    )
    daily_totals = aggregate_by(
        rated,
        ["market", "product_id", "review_day"],
        "count(*) AS day_rows",
        "sum(stars) AS star_sum",
    )
    cumulative_window = Window.partitionBy("market", "product_id").orderBy("day_number")
    rolling_window = cumulative_window.rangeBetween(-27, 0)
    row_count = F.sum("day_rows")
    star_sum = F.sum("star_sum")
    return (
        daily_totals.filter("review_day IS NOT NULL")
        .withColumn("day_number", F.unix_date("review_day"))
        .select(
            "market",
            "product_id",
            "review_day",
            "day_rows",
            row_count.over(rolling_window).alias("rows_28d"),
            (
                star_sum.over(rolling_window).cast("double")
                / row_count.over(rolling_window)
            ).alias("stars_28d"),
            (
                star_sum.over(cumulative_window).cast("double")
                / row_count.over(cumulative_window)
            ).alias("stars_to_date"),
        )
    )


def compare_releases(reviews: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Compare the mean rating and sentiment of each ``major.minor`` release with the product's previous release."""
    versioned = reviews.filter(
        F.col("product_id").isNotNull() & F.col("version").rlike(_RELEASE_PATTERN)
    )
    major, minor = (
        F.regexp_extract("version", _RELEASE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    reviews_by_release = aggregate_reviews(
        versioned, "product_id", major.alias("major"), minor.alias("minor")
    )
    release_stats = aggregate_by(
        reviews_by_release.join(aggregate_sentiment(sentiment), KEY_COLUMNS),
        ["market", "product_id", "major", "minor"],
        "sum(review_rows * sentiment_rows) AS pairs",
        "try_divide(sum(star_sum * sentiment_rows), sum(star_count * sentiment_rows)) AS mean_stars",
        "try_divide(sum(score_sum * review_rows), sum(score_count * review_rows)) AS mean_score",
    )
    release_window = Window.partitionBy("market", "product_id").orderBy(
        "major", "minor"
    )
    return release_stats.withColumns(
        {
            "previous_stars": F.lag("mean_stars").over(release_window),
            "previous_score": F.lag("mean_score").over(release_window),
        }
    )


def sentiment_distribution_by_stars(
    reviews: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Compute the distribution of positive, negative, mixed and neutral reviews per market and star rating."""
    class_expr = f"""CASE WHEN sentiment_score >= {POLARITY_THRESHOLD} THEN 'positive'
                    WHEN sentiment_score <= -{POLARITY_THRESHOLD} THEN 'negative'
                    WHEN sentiment_magnitude >= {MIXED_MAGNITUDE_THRESHOLD} THEN 'mixed'
                    ELSE 'neutral' END AS tone"""
    classified = sentiment.filter("sentiment_score IS NOT NULL").selectExpr(
        *KEY_COLUMNS, class_expr
    )
    class_counts = aggregate_per_review(
        classified,
        *(f"count_if(tone = '{name}') AS {name}" for name in _SENTIMENT_CLASSES),
    )
    counts_by_rating = aggregate_by(
        aggregate_reviews(reviews, "stars").join(class_counts, KEY_COLUMNS),
        ["market", "stars"],
        *(f"sum(review_rows * {name}) AS {name}" for name in _SENTIMENT_CLASSES),
    )
    return (
        counts_by_rating.selectExpr(
            "*",
            unpivot_sql(
                "tone, pairs", (f"'{name}', {name}" for name in _SENTIMENT_CLASSES)
            ),
        )
        .filter("pairs > 0")
        .selectExpr(
            "market",
            "stars",
            "tone",
            "pairs",
            f"pairs / ({' + '.join(_SENTIMENT_CLASSES)}) AS share",
        )
    )


def sentiment_percentiles(
    reviews: DataFrame,
    sentiment: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of sentiment score and magnitude per market and store."""
    weighted_values = sentiment.join(
        aggregate_reviews(reviews, "store"), KEY_COLUMNS
    ).selectExpr(
        "market",
        "store",
        "review_rows",
        unpivot_sql("measure, value", (f"'{m}', {m}" for m in SENTIMENT_MEASURES)),
    )
    return approx_weighted_percentiles(
        weighted_values,
        ["market", "store", "measure"],
        "value",
        "review_rows",
        percentiles,
    )


def most_negative_unanswered(
    reviews: DataFrame, sentiment: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each product's ``top_n`` most negative unanswered, non-deleted reviews, deduplicated by key.

    Spark also applies all three rank limits before their shuffles, which limits skew from hot keys or products.
    """
    sentiment_order = [
        F.asc("sentiment_score"),
        F.desc_nulls_last("sentiment_magnitude"),
    ]
    recency_order = [F.desc_nulls_last("date"), F.asc("id"), F.asc_nulls_last("review")]
    unanswered = reviews.filter(
        "id IS NOT NULL AND deleted IS NOT TRUE AND has_response IS NOT TRUE"
    )
    negative_scores = sentiment.filter(
        f"id IS NOT NULL AND sentiment_score <= -{POLARITY_THRESHOLD}"
    )
    texts = _top_n_per_group(
        unanswered, [*KEY_COLUMNS, "product_id"], recency_order, 1
    ).drop("place")
    scores = _top_n_per_group(negative_scores, KEY_COLUMNS, sentiment_order, 1).drop(
        "place"
    )
    ranked = _top_n_per_group(
        texts.join(scores, KEY_COLUMNS),
        ["product_id", "market"],
        sentiment_order + recency_order,
        top_n,
    )
    return ranked.select(
        "market", "product_id", "place", "id", "date", "review", *SENTIMENT_MEASURES
    )


def _top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: list, top_n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= top_n)
