"""N-gram analysis of low-rated reviews."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.text import ngram_at, tokens
from starsift.operators.joins import skew_aware_join
from starsift.operators.pairing import aggregate_topics, aggregate_by
from starsift.operators.sizes import repartition_small_input
from starsift.schemas import COMPLAINTS, KEY_COLUMNS, NEEDS

_LOW_RATED = "stars <= 2 AND review IS NOT NULL"


def find_uncovered_phrases(
    reviews: DataFrame,
    needs: DataFrame,
    complaints: DataFrame,
    top_n: int = 50,
    smoothing: int = 10,
) -> DataFrame:
    """Return the ``top_n`` bigrams most characteristic of low-rated reviews that mention no known topic.

    ``smoothing`` is added to each phrase's review count, so that a rare phrase cannot score highly.
    """
    topic_counts = aggregate_topics(needs, "needs", NEEDS).join(
        aggregate_topics(complaints, "complaints", COMPLAINTS), KEY_COLUMNS
    )
    coverage = topic_counts.selectExpr(
        *KEY_COLUMNS, "needs_mentioning + complaints_mentioning = 0 AS uncovered"
    )
    bigrams = F.transform(
        "tokens", lambda _, index: ngram_at(F.col("tokens"), index, 2)
    )
    phrases = (
        skew_aware_join(
            repartition_small_input(
                reviews.filter(_LOW_RATED).select(*KEY_COLUMNS, "review")
            ),
            coverage,
            KEY_COLUMNS,
            "inner",
        )
        .withColumn("tokens", tokens(F.col("review")))
        .select("uncovered", F.explode(F.array_distinct(bigrams)).alias("phrase"))
        .filter("phrase IS NOT NULL")
    )
    rank_order = [F.desc("score"), F.asc("phrase")]
    return (
        aggregate_by(
            phrases,
            ["phrase"],
            "count_if(uncovered) AS uncovered_rows",
            "count(*) AS low_rows",
        )
        .filter("uncovered_rows > 0")
        .selectExpr("*", f"uncovered_rows / (low_rows + {smoothing}) AS score")
        .orderBy(*rank_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*rank_order)).alias("place"), "*")
    )


def find_frequent_phrases(
    reviews: DataFrame, min_share: float = 0.002, ngram_size: int = 3
) -> DataFrame:
    """Find the n-grams that make up at least ``min_share`` of all n-grams in each market's low-rated reviews.

    A frequent-items sketch counts them in one pass and fixed memory, so the long tail of rare phrases is
    never shuffled. Its error is less than a quarter of ``min_share``, so filtering at ``0.75 * min_share``
    keeps every phrase above ``min_share`` and none below half of it.
    """
    phrases = (
        repartition_small_input(reviews.filter(_LOW_RATED).select("market", "review"))
        .withColumn("tokens", tokens(F.col("review")))
        .selectExpr("*", "posexplode_outer(tokens) AS (index, token)")
        .filter(f"index + {ngram_size} <= size(tokens)")
        .select(
            "market",
            ngram_at(F.col("tokens"), F.col("index"), ngram_size).alias("phrase"),
        )
    )
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(12 / min_share)
    return (
        aggregate_by(
            phrases,
            ["market"],
            f"approx_top_k(phrase, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total",
        )
        .selectExpr("market", "inline(top) AS (phrase, estimate)", "total")
        .filter(F.col("estimate") >= 0.75 * min_share * F.col("total"))
    )
