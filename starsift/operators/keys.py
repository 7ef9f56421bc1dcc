"""Deduplicate to one row per key, even when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import quote_identifier
from starsift.functions.text import is_blank
from starsift.schemas import KEY_COLUMNS

MESSAGE_ORDER = ("published_at", "message_id")


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null key column. A join infers the same filter, so plans with and without one share work."""
    return df.filter("id IS NOT NULL AND market IS NOT NULL")


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_by``, then by the other columns (nulls lowest), plus any ``aggregations``.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    max_row = F.expr(
        f"max(struct({', '.join(map(quote_identifier, sort_columns))})) AS _row"
    )
    output_columns = (
        quote_identifier(name) if name in key else f"_row.{quote_identifier(name)}"
        for name in df.columns
    )
    aggregated_df = df.groupBy(*key).agg(
        max_row, *(expr.alias(name) for name, expr in aggregations.items())
    )
    return aggregated_df.selectExpr(*output_columns, *aggregations)


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each review. All columns are shuffled, so select the ones you need first."""
    return max_row_per_key(drop_null_keys(messages), KEY_COLUMNS, MESSAGE_ORDER)


def get_latest_texts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-blank text and its date for each review key."""
    scorable = drop_null_keys(reviews).filter(~is_blank(F.col("review")))
    return max_row_per_key(
        scorable.select("market", "id", "date", "review"),
        KEY_COLUMNS,
        ["date", "review"],
    )
