"""Reports on complaint spikes, top complaints by version, co-occurrence with needs and keyword sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.functions.dates import review_day
from starsift.operators.pairing import (
    aggregate_reviews,
    unpivot_sql,
    aggregate_topics,
    aggregate_by,
)
from starsift.operators.sizes import repartition_small_input
from starsift.schemas import COMPLAINTS, KEY_COLUMNS, NEEDS
from starsift.scoring.lexicon import LexiconScorer


def complaint_spikes(
    reviews: DataFrame,
    complaints: DataFrame,
    labels: Sequence[str] = COMPLAINTS,
    baseline_days: int = 28,
    min_mentions: int = 5,
    spike_factor: float = 3,
) -> DataFrame:
    """Count daily mentions per complaint and market, and flag spikes relative to the trailing mean."""
    reviews_by_day = aggregate_reviews(reviews, review_day().alias("review_day"))
    daily_mentions = aggregate_by(
        reviews_by_day.join(
            aggregate_topics(complaints, "complaints", labels), KEY_COLUMNS
        ),
        ["market", "review_day"],
        *_mention_sum_exprs(labels),
    )
    baseline_window = (
        Window.partitionBy("market", "label")
        .orderBy(F.unix_date("review_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily_mentions.selectExpr("market", "review_day", _unpivot_mentions_sql(labels))
        .filter("review_day IS NOT NULL AND mentions > 0")
        .withColumn(
            "earlier", F.coalesce(F.sum("mentions").over(baseline_window), F.lit(0))
        )
        .selectExpr(
            "market",
            "label",
            "review_day",
            "mentions",
            f"earlier / {baseline_days} AS baseline",
            f"mentions >= {min_mentions} AND mentions * {baseline_days} >= {spike_factor} * earlier AS spike",
        )
    )


def top_complaints_by_version(
    reviews: DataFrame,
    complaints: DataFrame,
    labels: Sequence[str] = COMPLAINTS,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` most mentioned complaints per market, product and version."""
    version_columns = ["market", "product_id", "version"]
    version_mentions = aggregate_by(
        aggregate_reviews(reviews, "product_id", "version").join(
            aggregate_topics(complaints, "complaints", labels), KEY_COLUMNS
        ),
        version_columns,
        "sum(review_rows * complaints_rows) AS pairs",
        *_mention_sum_exprs(labels),
    )
    return (
        version_mentions.selectExpr(
            *version_columns, "pairs", _unpivot_mentions_sql(labels)
        )
        .filter("mentions > 0")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*version_columns).orderBy(
                    F.desc("mentions"), "label"
                )
            ),
        )
        .filter(F.col("place") <= top_n)
        .selectExpr(
            *version_columns, "place", "label", "mentions", "mentions / pairs AS share"
        )
    )


def need_complaint_overlap(needs: DataFrame, complaints: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for every need and complaint pair."""
    key_counts = aggregate_topics(needs, "needs", NEEDS).join(
        aggregate_topics(complaints, "complaints", COMPLAINTS), KEY_COLUMNS
    )
    count_columns = [
        f"{label}_{metric}"
        for label in NEEDS + COMPLAINTS
        for metric in ("scores", "mentions")
    ]
    # Most reviews share a mention pattern, so pre-aggregate by pattern before unpivoting each into 78 rows.
    # An all-zero row ensures that every pair appears in the output, even for empty tables.
    zero_row = needs.sparkSession.range(1, numPartitions=1).selectExpr(
        *["0L"] * (len(count_columns) + 1)
    )
    patterns = aggregate_by(key_counts, count_columns, "count(*) AS reviews").union(
        zero_row
    )
    for topic_type, labels in (("need", NEEDS), ("complaint", COMPLAINTS)):
        label_exprs = (
            f"'{label}', {label}_scores, {label}_mentions" for label in labels
        )
        patterns = patterns.selectExpr(
            "*",
            unpivot_sql(
                f"{topic_type}, {topic_type}_scored, {topic_type}_raised", label_exprs
            ),
        )
    return aggregate_by(
        patterns,
        ["need", "complaint"],
        "sum(reviews * need_scored * complaint_scored) AS pairs",
        "sum(reviews * need_raised * complaint_scored) AS need_mentions",
        "sum(reviews * need_scored * complaint_raised) AS complaint_mentions",
        "sum(reviews * need_raised * complaint_raised) AS joint_mentions",
    ).selectExpr(
        "*",
        "try_divide(double(joint_mentions) * pairs, double(need_mentions) * complaint_mentions) AS lift",
    )


def sentiment_by_topic_word(
    reviews: DataFrame, scorer: LexiconScorer, words: Sequence[str] = COMPLAINTS
) -> DataFrame:
    """Average sentiment per market and word over only the sentences containing it. Words must be lowercase."""
    lowercase_review = F.lower("review")
    candidates = repartition_small_input(reviews.select("market", "review")).withColumn(
        "review",
        F.when(
            F.exists(
                nested_literal(words), lambda word: F.contains(lowercase_review, word)
            ),
            F.col("review"),
        ),
    )
    mentions = (
        scorer.by_sentence(candidates)
        .selectExpr(
            "market",
            "inline(arrays_zip(sentences, sentence_values)) AS (tokens, value)",
        )
        .withColumn(
            "label", F.explode(F.array_intersect(nested_literal(words), "tokens"))
        )
    )
    return aggregate_by(
        mentions,
        ["market", "label"],
        "count(*) AS sentences",
        "count(value) AS valued_sentences",
        "round(avg(value), 9) AS mean_value",
    )


def _mention_sum_exprs(labels: Sequence[str]) -> list[str]:
    return [
        f"sum(review_rows * {label}_mentions) AS {label}_mentions" for label in labels
    ]


def _unpivot_mentions_sql(labels: Sequence[str]) -> str:
    return unpivot_sql(
        "label, mentions", (f"'{label}', {label}_mentions" for label in labels)
    )
