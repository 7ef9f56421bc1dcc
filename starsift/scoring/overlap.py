"""Topic scoring by word overlap. Runs in the JVM and needs no model or training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.text import is_blank, tokens, tokenize_string
from starsift.scoring import BLANK_TEXT


def score_word_overlap(rows: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Score each topic by the fraction of its distinct tokens found in the review, or 0 if it has no tokens."""
    topic_words = [sorted(set(tokenize_string(topic))) for topic in topics]
    vocabulary = sorted({word for words in topic_words for word in words})
    review = F.col("review")
    scores_sql = f"array({', '.join(map(_overlap_ratio_sql, topic_words))})"
    return rows.withColumns(
        {
            "_found": F.filter(tokens(review), lambda token: token.isin(vocabulary)),
            "error": F.when(is_blank(review), BLANK_TEXT),
        }
    ).selectExpr(
        "* EXCEPT (_found, error)",
        f"IF(error IS NULL, {scores_sql}, NULL) AS scores",
        "error",
    )


def _overlap_ratio_sql(words: Sequence[str]) -> str:
    match_count_sql = " + ".join(
        f"int(array_contains(_found, '{word}'))" for word in words
    )
    return f"({match_count_sql}) / {len(words)}" if words else "0D"
