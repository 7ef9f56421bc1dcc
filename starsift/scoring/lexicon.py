"""Lexicon-based sentiment scoring. Runs in the JVM and needs no external service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import array_mean, array_sum
from starsift.functions.text import is_blank, map_with_negation, sentences, tokens
from starsift.scoring import BLANK_TEXT
from starsift.scoring.words import MAX_INLINE_WORDS, WordLookup

DECIMALS = 9


class LexiconScorer:
    """Sentiment scorer backed by a lexicon with ``word`` and ``weight`` columns.

    Each token found in the lexicon contributes its weight, negated after *not*, *no* or *never*. A sentence's
    score is the mean of its matched weights. The review's score is the mean of the sentence scores and its
    magnitude is the sum of their absolute values, so mixed sentiment gives a score near 0 and a high magnitude.
    """

    def __init__(self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._weights = WordLookup(lexicon.select("word", "weight"), max_inline_words)

    def __call__(self, df: DataFrame) -> DataFrame:
        is_blank_review = is_blank(F.col("review"))
        scores = F.col("_values")
        scored_df = self.by_sentence(df).withColumn(
            "_values", F.when(~is_blank_review, F.array_compact("sentence_values"))
        )
        return scored_df.select(
            *df.columns,
            F.round(
                array_sum(scores) / F.greatest(F.array_size(scores), F.lit(1)), DECIMALS
            ).alias("sentiment_score"),
            F.round(
                array_sum(F.transform(scores, lambda score: F.abs(score))), DECIMALS
            ).alias("sentiment_magnitude"),
            F.when(is_blank_review, BLANK_TEXT).alias("error"),
        )

    def by_sentence(self, df: DataFrame) -> DataFrame:
        """Add ``sentences`` (tokens per sentence) and ``sentence_values`` (score per sentence, null if no match)."""
        prepared_df, lookup_weight = self._weights.attach(df, tokens(F.col("review")))

        def score_token(token: Column, is_negated: Column) -> Column:
            return lookup_weight(token) * F.when(is_negated, -1.0).otherwise(1.0)

        weights = F.transform(
            "sentences",
            lambda sentence: F.array_compact(map_with_negation(sentence, score_token)),
        )
        tokenized_df = prepared_df.withColumn("sentences", sentences(F.col("review")))
        return tokenized_df.select(
            *df.columns,
            "sentences",
            F.transform(weights, array_mean).alias("sentence_values"),
        )
