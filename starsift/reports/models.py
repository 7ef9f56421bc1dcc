"""Topic model monitoring: score drift over time and a candidate model's agreement with stored scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.functions.dates import review_day
from starsift.functions.labels import topics_from_columns
from starsift.operators.joins import skew_aware_join
from starsift.operators.pairing import (
    aggregate_reviews,
    unpivot_sql,
    aggregate_topics,
    aggregate_by,
)
from starsift.operators.sizes import repartition_small_input
from starsift.schemas import COMPLAINTS, KEY_COLUMNS
from starsift.scoring import TopicScorer


def score_drift(
    reviews: DataFrame, scores: DataFrame, labels: Sequence[str] = COMPLAINTS
) -> DataFrame:
    """Compute the total variation distance between each label's monthly and overall ten-bin score histograms."""
    month = F.when(review_day().isNotNull(), F.substring("date", 1, 7)).alias("month")
    binned_scores = (
        scores.join(aggregate_reviews(reviews, month), KEY_COLUMNS)
        .selectExpr(
            "month",
            "review_rows",
            unpivot_sql("label, score", (f"'{label}', `{label}`" for label in labels)),
        )
        .filter("month IS NOT NULL AND score IS NOT NULL")
        .selectExpr("*", "least(floor(10 * score), 9) AS bin")
    )
    bins = aggregate_by(
        binned_scores,
        ["label", "month", "bin"],
        "sum(review_rows) AS n",
        "sum(review_rows * score) AS score_sum",
    )
    bin_shares = bins.repartition("label").selectExpr(
        "*",
        "n / sum(n) OVER (PARTITION BY label, month) AS share",
        "sum(n) OVER (PARTITION BY label, bin) / sum(n) OVER (PARTITION BY label) AS usual_share",
    )
    # Both distributions sum to 1, so summing only the positive differences is enough, and empty bins add nothing.
    return aggregate_by(
        bin_shares,
        ["label", "month"],
        "sum(n) AS scores",
        "sum(score_sum) / sum(n) AS mean_score",
        "sum(greatest(share - usual_share, 0)) AS drift",
    )


def scorer_agreement(
    reviews: DataFrame,
    scores: DataFrame,
    scorer: TopicScorer,
    labels: Sequence[str] = COMPLAINTS,
    threshold_percents: Sequence[int] = tuple(range(10, 100, 10)),
) -> DataFrame:
    """Compute the confusion matrix and F1 of a candidate ``scorer`` against stored mentions, per label and threshold."""
    texts = repartition_small_input(
        reviews.select(*KEY_COLUMNS, "review").filter("id IS NOT NULL")
    )
    predictions = (
        scorer(texts, topics_from_columns(labels))
        .filter("error IS NULL")
        .select(*KEY_COLUMNS, "scores")
    )
    label_exprs = (
        f"'{label}', round(scores[{index}], 9), {label}_mentions, {label}_scores - {label}_mentions"
        for index, label in enumerate(labels)
    )
    # Pre-aggregate pairs by the highest threshold they reach, so only the counts are exploded across thresholds.
    threshold_cases = " ".join(
        f"WHEN score >= {percent} / 100 THEN {percent}"
        for percent in sorted(threshold_percents)[::-1]
    )
    pairs = (
        skew_aware_join(
            predictions,
            aggregate_topics(scores, "stored", labels),
            KEY_COLUMNS,
            "inner",
        )
        .selectExpr(unpivot_sql("label, score, actual, other", label_exprs))
        .selectExpr(
            "label", f"CASE {threshold_cases} ELSE -1 END AS reached", "actual", "other"
        )
    )
    zero_rows = reviews.sparkSession.range(1, numPartitions=1).selectExpr(
        unpivot_sql(
            "label, reached, actual, other",
            (f"'{label}', -1, 0L, 0L" for label in labels),
        )
    )
    bucket_counts = aggregate_by(
        pairs, ["label", "reached"], "sum(actual) AS actual", "sum(other) AS other"
    ).union(zero_rows)
    return aggregate_by(
        bucket_counts.withColumn(
            "threshold_percent",
            F.explode(nested_literal(threshold_percents, "array<int>")),
        ),
        ["label", "threshold_percent"],
        "sum(IF(reached >= threshold_percent, actual, 0)) AS true_pos",
        "sum(IF(reached >= threshold_percent, other, 0)) AS false_pos",
        "sum(IF(reached < threshold_percent, actual, 0)) AS false_neg",
        "sum(IF(reached < threshold_percent, other, 0)) AS true_neg",
    ).selectExpr(
        "*", "try_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg) AS f1"
    )
