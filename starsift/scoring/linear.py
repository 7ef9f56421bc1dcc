"""Stored linear text models, evaluated inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.arrays import array_sum
from starsift.functions.labels import normalize_label, topic_columns
from starsift.functions.text import is_blank, map_with_negation, sentences, tokens
from starsift.schemas import TOKEN_WEIGHTS
from starsift.scoring import BLANK_TEXT, TOO_LONG
from starsift.scoring.words import MAX_INLINE_WORDS, WordLookup
from starsift.sources.catalog import open_table

BIAS = "<bias>"


class LinearTopicScorer:
    """Topic scorer with one logistic model per label, stored as ``label``, ``token`` and ``weight`` rows.

    A topic's score is the sigmoid of the summed weights of ``<bias>`` and the review's distinct tokens. If
    ``max_tokens`` is set, longer reviews are rejected rather than truncated.
    """

    def __init__(
        self,
        weights: DataFrame,
        max_tokens: int | None = None,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        self._weights = weights
        self._max_tokens = max_tokens
        self._max_inline_words = max_inline_words

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, max_tokens: int | None = None
    ) -> "LinearTopicScorer":
        return cls(open_table(spark, location).read(TOKEN_WEIGHTS), max_tokens)

    def __call__(self, df: DataFrame, topics: Sequence[str]) -> DataFrame:
        review = F.col("review")
        prepared_df, lookup_weights = self._by_token(topics).attach(
            df, F.array_append(tokens(review), BIAS)
        )
        error = F.when(is_blank(review), BLANK_TEXT)
        if self._max_tokens is not None:
            error = error.when(F.array_size("_tokens") > self._max_tokens, TOO_LONG)
        weight_vectors = F.array_compact(
            F.transform(
                F.array_append(F.array_distinct("_tokens"), BIAS), lookup_weights
            )
        )
        zeros = F.array_repeat(F.lit(0.0), len(topics))
        logits = F.aggregate(
            weight_vectors,
            zeros,
            lambda acc, vector: F.zip_with(acc, vector, lambda a, b: a + b),
        )
        scores = F.transform(logits, lambda logit: 1 / (1 + F.exp(-logit)))
        validated_df = prepared_df.withColumn("_tokens", tokens(review)).withColumn(
            "error", error
        )
        return validated_df.select(
            *df.columns,
            F.when(F.col("error").isNull(), scores).alias("scores"),
            "error",
        )

    def _by_token(self, topics: Sequence[str]) -> WordLookup:
        weight_exprs = (
            f"coalesce(max(weight) FILTER (WHERE name = '{name}'), 0)"
            for name in topic_columns(topics)
        )
        labeled_df = self._weights.withColumn("name", normalize_label(F.col("label")))
        vectors_df = labeled_df.groupBy("token").agg(
            F.expr(f"array({', '.join(weight_exprs)})")
        )
        return WordLookup(vectors_df, self._max_inline_words)


def extract_sentiment_features(text: Column) -> Column:
    """Tokenize a text, prefixing tokens that follow a negation word with ``~``."""

    def mark_negation(token: Column, is_negated: Column) -> Column:
        return F.when(is_negated, F.concat(F.lit("~"), token)).otherwise(token)

    return F.flatten(
        F.transform(
            sentences(text), lambda sentence: map_with_negation(sentence, mark_negation)
        )
    )


class LinearSentimentScorer:
    """Sentiment scorer with trained ``token`` and ``weight`` rows over :func:`extract_sentiment_features`.

    The score is the ``<bias>`` weight plus the sum of the matched feature weights divided by the square root
    of their count, clipped to [-1, 1]. The magnitude is the same normalized sum over the absolute weights.
    """

    def __init__(self, weights: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._weights = WordLookup(weights.select("token", "weight"), max_inline_words)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LinearSentimentScorer":
        return cls(open_table(spark, location).read(TOKEN_WEIGHTS))

    def __call__(self, df: DataFrame) -> DataFrame:
        review = F.col("review")
        matched_weights = F.col("_hits")
        is_blank_review = is_blank(review)
        features = F.array_distinct(extract_sentiment_features(review))
        prepared_df, lookup_weight = self._weights.attach(
            df, F.array_append(features, BIAS)
        )
        norm = F.sqrt(F.greatest(F.array_size(matched_weights), F.lit(1)))
        score = (
            F.coalesce(lookup_weight(F.lit(BIAS)), F.lit(0.0))
            + array_sum(matched_weights) / norm
        )
        magnitude = (
            array_sum(F.transform(matched_weights, lambda weight: F.abs(weight))) / norm
        )
        return prepared_df.withColumn(
            "_hits", F.array_compact(F.transform(features, lookup_weight))
        ).select(
            *df.columns,
            F.when(
                ~is_blank_review, F.least(F.greatest(score, F.lit(-1.0)), F.lit(1.0))
            ).alias("sentiment_score"),
            F.when(~is_blank_review, magnitude).alias("sentiment_magnitude"),
            F.when(is_blank_review, BLANK_TEXT).alias("error"),
        )
