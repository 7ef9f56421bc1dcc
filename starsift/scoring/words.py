"""Word lookups for use in column expressions over a review's tokens."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from starsift.functions.arrays import nested_literal
from starsift.operators.joins import skew_aware_join

MAX_INLINE_WORDS = 2_000


class WordLookup:
    """A two-column lookup table that maps each unique word to a number or an array of numbers.

    A table of at most ``max_inline_words`` rows is inlined in the query plan, so scoring needs no shuffle. A
    larger one is joined to the words of each distinct text instead. Both strategies return the same values.
    """

    def __init__(self, lookup_df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._entries = lookup_df.toDF("word", "value").dropna()
        self._max_inline_words = max_inline_words

    def attach(
        self, df: DataFrame, words: Column
    ) -> tuple[DataFrame, Callable[[Column], Column]]:
        """Prepare ``df`` for lookups of ``words``, an expression that must depend only on the ``review`` column.

        Returns the DataFrame, possibly with helper columns, and a function that maps a word to its value or null.
        """
        if self._inlined is not None:
            return df, self._inlined
        hashed_df = df.withColumn("_text", F.unhex(F.sha2("review", 256)))
        words_df = hashed_df.dropDuplicates(["_text"]).select(
            "_text", F.explode(F.array_distinct(words)).alias("word")
        )
        matches_df = (
            skew_aware_join(words_df, self._entries, ["word"], "inner")
            .groupBy("_text")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias(
                    "_known"
                )
            )
        )
        return (
            skew_aware_join(hashed_df, matches_df, ["_text"]),
            lambda word: F.col("_known")[word],
        )

    @cached_property
    def _inlined(self) -> Callable[[Column], Column] | None:
        return _build_inline_lookup(self._entries, self._max_inline_words)


def _build_inline_lookup(
    lookup_df: DataFrame, max_words: int
) -> Callable[[Column], Column] | None:
    """Build a literal lookup from the first column to the second, or return ``None`` above ``max_words`` rows."""
    word_field, value_field = lookup_df.schema
    rows = lookup_df.select("*", F.hash(word_field.name)).limit(max_words + 1).collect()
    if len(rows) > max_words:
        return None
    # Map lookups in Spark are linear scans, so bucket the words by hash into many small maps.
    num_buckets = len(rows) + 1
    buckets = [{} for _ in range(num_buckets)]
    for word, value, word_hash in rows:
        buckets[word_hash % num_buckets][word] = value
    hash_table = nested_literal(
        buckets, ArrayType(MapType(StringType(), value_field.dataType))
    )
    return lambda word: hash_table[F.pmod(F.hash(word), F.lit(num_buckets))][word]
