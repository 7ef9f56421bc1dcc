"""Exact deduplication by two-pass Bloom filtering, in built-in functions only.

Texts are equal if they are identical without their ASCII white space; null equals empty. Of equal texts the row
with the most code points stays, then the one with the smallest ``doc_id``, null last. Of rows that tie in both,
such as repeated rows, exactly one stays.

The first pass builds a filter of the hashes seen at least twice. In the second, only the rows that it holds are
shuffled and compared by SHA-256; the rest pass straight through. Copies are folded within each task before the
shuffle, so one text may fill any share of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from starsift.llm.columns import WHITESPACE_PATTERN, text_or_empty
from starsift.llm.tables import stored
from starsift.operators.joins import skew_aware_join


def mark_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest``.

    The texts are read once and never shuffled; both passes run over their digests.
    """
    rank = F.struct(
        _dedup_sort_key().alias("preference"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = stored(
        docs.select("doc_id", _digest().alias("digest"), rank.alias("rank")), "digests"
    )
    suspects, unique = BloomFilter(
        digests, F.col("digest"), times=2, max_bytes=filter_bytes
    ).split(digests)
    groups = suspects.groupBy("digest").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    judged = skew_aware_join(suspects, groups, ["digest"], "inner").selectExpr(
        "doc_id",
        "best.preference.doc_id AS keep_id",
        "group_size",
        "rank.row = best.row AS kept",
        "digest",
    )
    return judged.union(
        unique.selectExpr("doc_id", "doc_id AS keep_id", "1L", "true", "digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The rows that stay, with all their columns."""
    suspects, unique = BloomFilter(
        docs, _normalised_text(), times=2, max_bytes=filter_bytes
    ).split(docs)
    ranked = suspects.select(
        F.struct("*").alias("row"),
        _digest().alias("digest"),
        _dedup_sort_key().alias("rank"),
    )
    return unique.union(
        ranked.groupBy("digest")
        .agg(F.min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def _normalised_text() -> Column:
    return F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def _digest() -> Column:
    return F.unhex(F.sha2(_normalised_text(), 256))


def _dedup_sort_key() -> Column:
    """Smallest for the row that stays."""
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
    )
