"""Learn word weights from star ratings to extend the lexicon to slang and other languages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import (
    SENTENCE_TERMINATORS,
    is_negated,
    tokenize_with_terminators,
)
from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.pairing import aggregate_by
from starsift.operators.sizes import repartition_small_input
from starsift.sources.catalog import open_table


def compute_word_weights(
    reviews: DataFrame, min_occurrences: int = 5, smoothing: int = 10
) -> DataFrame:
    """Return each frequent ``word`` with its ``occurrences`` and a ``weight`` in [-1, 1].

    The weight is the mean rating over the word's occurrences, scaled from -1 (one star) to 1 (five stars) and
    negated by the lexicon scorer's rules. ``smoothing`` is a neutral pseudocount that shrinks rare words towards 0.
    """
    rated_reviews = repartition_small_input(
        reviews.filter("stars BETWEEN 1 AND 5 AND review IS NOT NULL").select(
            "stars", "review"
        )
    )
    tokens = (
        rated_reviews.select(
            F.expr("(double(stars) - 3) / 2 AS vote"),
            tokenize_with_terminators(F.col("review")).alias("sequence"),
        )
        .selectExpr("*", "posexplode_outer(sequence) AS (index, word)")
        .filter(~F.col("word").isin(*SENTENCE_TERMINATORS))
        .withColumn("negated", is_negated(F.col("sequence"), F.col("index")))
    )
    weight_expr = f"sum(IF(negated, -vote, vote)) / (count(*) + {smoothing}) AS weight"
    return aggregate_by(
        tokens, ["word"], "count(*) AS occurrences", weight_expr
    ).filter(F.col("occurrences") >= min_occurrences)


def learn_lexicon(reviews: DataFrame, *, output: str) -> JobResult:
    """Overwrite ``output`` with the result of :func:`compute_word_weights`, for use with ``LexiconScorer``."""
    require_parameters(output=output)
    table = open_table(reviews.sparkSession, output)
    return log_job_result(
        "learn_lexicon", table, table.replace(compute_word_weights(reviews))
    )
