import re

import pytest
from pyspark.sql import functions as F

from starsift.llm.bloom import BloomFilter
from starsift.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import CONFLICTING_COLUMNS, corpus
from tests.support import get_final_plan, values

ROWS = [
    (1, "a b"),
    (2, "a\tb "),
    (3, " ab\n"),
    (4, "A b"),
    (5, None),
    (6, ""),
    (7, "twice"),
    (7, "twice"),
    (None, "twice"),
    (8, "a\N{NO-BREAK SPACE}b"),
    (9, "long " * 100_000),
    (10, "long" * 100_000),
]


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    assert values(
        mark_exact_duplicates(corpus(spark, ROWS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 7, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (10, 9, 2, False),
    ]


def test_drop_exact_duplicates_returns_kept_rows_with_all_columns(spark):
    deduplicated_df = drop_exact_duplicates(corpus(spark, ROWS))
    assert values(deduplicated_df) == [
        (doc_id, dict(ROWS)[doc_id], "web", *CONFLICTING_COLUMNS)
        for doc_id in (2, 4, 5, 7, 8, 9)
    ]


@pytest.mark.parametrize("operator", [mark_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpus(spark, [])).count() == 0


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert (
        mark_exact_duplicates(docs_df, filter_bytes=1).filter("kept").count() == 40_001
    )


def test_bloom_filter_flags_all_duplicates_and_passes_most_unique_rows_without_shuffle(
    spark,
):
    df = spark.range(50_000).selectExpr("IF(id < 1000, id % 500, id) AS key")
    candidates_df, unique_df = BloomFilter(df, F.col("key"), times=2).split(df)
    assert candidates_df.filter("key < 500").count() == 1000
    assert 48_000 < unique_df.count() == 50_000 - candidates_df.count()
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow", get_final_plan(unique_df)
    )
