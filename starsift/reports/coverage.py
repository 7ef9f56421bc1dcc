"""Reports on join key coverage and integrity across the reviews and score tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import quote_identifier
from starsift.functions.text import is_blank
from starsift.operators.filters import with_calendar
from starsift.operators.joins import skew_aware_join
from starsift.operators.pairing import aggregate_per_review, unpivot_sql, aggregate_by
from starsift.schemas import KEY_COLUMNS

_SCORE_TABLES = ("sentiment", "needs", "complaints")


def find_unscored_reviews(
    reviews: DataFrame, sentiment: DataFrame, needs: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Return review rows missing from at least one score table, flagging whether they can be scored."""
    is_scorable = F.col("id").isNotNull() & ~is_blank(F.col("review"))
    flagged_reviews = reviews.select(
        *KEY_COLUMNS, "date", "product_id", is_scorable.alias("scorable")
    )
    missing_score_exprs = (
        f"coalesce({name}_rows, 0) = 0 AS lacks_{name}" for name in _SCORE_TABLES
    )
    return (
        skew_aware_join(
            flagged_reviews,
            _count_score_rows(sentiment, needs, complaints),
            KEY_COLUMNS,
        )
        .selectExpr(
            "market", "id", "date", "product_id", *missing_score_exprs, "scorable"
        )
        .filter(" OR ".join(f"lacks_{name}" for name in _SCORE_TABLES))
    )


def weekly_coverage(
    reviews: DataFrame, sentiment: DataFrame, needs: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Count review rows missing each score, and the resulting wide table rows, per market and ISO week."""
    week_columns = ["iso_year", "iso_week"]
    key_counts = (
        aggregate_by(
            with_calendar(reviews), [*KEY_COLUMNS, *week_columns], "count(*) AS copies"
        )
        .join(_count_score_rows(sentiment, needs, complaints), KEY_COLUMNS, "left")
        .selectExpr(
            "*",
            "coalesce(sentiment_rows * needs_rows * complaints_rows, 0) AS combinations",
        )
    )
    return aggregate_by(
        key_counts,
        ["market", *week_columns],
        "sum(copies) AS review_rows",
        *(
            f"sum(IF({name}_rows > 0, 0, copies)) AS no_{name}"
            for name in _SCORE_TABLES
        ),
        "sum(IF(combinations > 0, copies, 0)) AS complete_rows",
        "sum(copies * combinations) AS wide_rows",
    )


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, duplicate, conflicting and orphaned ids per table and market. The reviews table must be first.

    All tables share a single shuffle by key. Rows are compared by a 64-bit hash to avoid shuffling their text.
    """

    def hash_rows(index: int, df: DataFrame) -> DataFrame:
        hash_args = ", ".join(
            f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
            for name in df.columns
        )
        return df.selectExpr(
            *KEY_COLUMNS, f"{index} AS source", f"xxhash64({hash_args}) AS content"
        )

    indexes = range(len(tables))
    key_stats = aggregate_by(
        reduce(DataFrame.union, map(hash_rows, indexes, tables.values())),
        KEY_COLUMNS,
        *(f"count_if(source = {i}) AS rows_{i}" for i in indexes),
        *(
            f"min(IF(source = {i}, content, NULL)) < max(IF(source = {i}, content, NULL)) AS mix_{i}"
            for i in indexes
        ),
    )
    unpivot_expr = unpivot_sql(
        "source, copies, differ", (f"{i}, rows_{i}, mix_{i}" for i in indexes)
    )
    audit = aggregate_by(
        key_stats.selectExpr(
            "market", "id IS NOT NULL AS has_id", "rows_0", unpivot_expr
        ).filter("copies > 0"),
        ["source", "market"],
        "sum(copies) AS row_count",
        "sum(IF(has_id, 0, copies)) AS null_id_rows",
        "count_if(has_id) AS ids",
        "count_if(has_id AND copies > 1) AS repeated_ids",
        "count_if(has_id AND differ) AS conflicting_ids",
        "count_if(has_id AND rows_0 = 0) AS orphan_ids",
    )
    return audit.select(
        F.get(F.lit(list(tables)), "source").alias("table_name"), *audit.columns[1:]
    )


def _count_score_rows(*score_tables: DataFrame) -> DataFrame:
    """Count rows per key in each score table, using a single shuffle of their keys."""
    tagged = (
        scores.selectExpr(*KEY_COLUMNS, f"{index} AS source")
        for index, scores in enumerate(score_tables)
    )
    count_exprs = (
        f"count_if(source = {index}) AS {name}_rows"
        for index, name in enumerate(_SCORE_TABLES)
    )
    return aggregate_per_review(reduce(DataFrame.union, tagged), *count_exprs)


def summarize_review_keys(
    reviews: DataFrame, sentiment: DataFrame, needs: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Return per-table row counts and the maximum date and scores for every key. Null ids form one key per market."""

    def get_max_score(scores: DataFrame) -> Column:
        return F.array_max(
            F.array(
                *(scores[name] for name in scores.columns if name not in KEY_COLUMNS)
            )
        )

    sources = {
        "review_rows": (reviews, "date", F.col("date")),
        "sentiment_rows": (sentiment, "sentiment_score", F.col("sentiment_score")),
        "need_rows": (needs, "need_score", get_max_score(needs)),
        "complaint_rows": (complaints, "complaint_score", get_max_score(complaints)),
    }
    tagged = (
        df.select(*KEY_COLUMNS, F.lit(1).alias(tag), value.alias(name))
        for tag, (df, name, value) in sources.items()
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    max_exprs = (F.max(name).alias(name) for _, name, _ in sources.values())
    return combined.groupBy("market", "id").agg(
        *(F.count(tag).alias(tag) for tag in sources), *max_exprs
    )
