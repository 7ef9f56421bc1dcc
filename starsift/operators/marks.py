"""High-water marks: the latest stored review dates, which determine where the next incremental load starts."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import parse_day, review_day
from starsift.schemas import PRODUCTS


def get_high_water_marks(
    reviews: DataFrame, group_by: Sequence[str] = ("market",)
) -> DataFrame:
    """Return the maximum date string of each group as ``mark``, whether or not it is a valid date."""
    return reviews.groupBy(*group_by).agg(F.max("date").alias("mark"))


def plan_load(
    reviews: DataFrame,
    products: DataFrame,
    today: datetime.date | str,
    *,
    lookback_days: int = 1,
    per_product: bool = False,
) -> DataFrame:
    """Return each tracked product's ``mark``, ``mode`` and ``start_day``, using per-market or per-product marks.

    An ``incremental`` load starts ``lookback_days`` before the high-water mark to catch late-arriving reviews. With no
    mark, the load is ``full`` and has no start day. If the mark is not a valid date, a ``fallback`` load starts yesterday.
    """
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    yesterday = parse_day(today) - datetime.timedelta(days=1)
    group_by = PRODUCTS.names if per_product else ["market"]
    has_mark = F.col("mark").isNotNull()
    mark_day = review_day("mark")
    return products.join(
        get_high_water_marks(reviews, group_by), group_by, "left"
    ).select(
        *PRODUCTS.names,
        "mark",
        F.when(mark_day.isNotNull(), "incremental")
        .when(has_mark, "fallback")
        .otherwise("full")
        .alias("mode"),
        F.when(
            has_mark, F.coalesce(F.date_sub(mark_day, lookback_days), F.lit(yesterday))
        ).alias("start_day"),
    )


def is_on_or_after_start_day() -> Column:
    """Return a predicate that is true if ``start_day`` is null or the row has a valid date on or after it."""
    return F.col("start_day").isNull() | F.coalesce(
        review_day() >= F.col("start_day"), F.lit(False)
    )
