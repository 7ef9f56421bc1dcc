"""Filter reviews by product, day, week and scoring state.

Parquet predicate pushdown works on the date string but not on a parsed date, so each time filter also bounds the string.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import validate_iso_week, iso_year, parse_day, review_day
from starsift.operators.joins import skew_aware_join
from starsift.schemas import KEY_COLUMNS, PRODUCTS


def filter_tracked_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose product is tracked in their market."""
    return df.join(products, PRODUCTS.names, "left_semi").select(*df.columns)


def filter_from_day(reviews: DataFrame, start: datetime.date | str | None) -> DataFrame:
    """Return reviews with a valid date on or after ``start``, or all reviews if ``start`` is ``None``."""
    if start is None:
        return reviews
    return reviews.filter(
        (F.col("date") >= parse_day(start).isoformat()) & review_day().isNotNull()
    )


def filter_on_day(reviews: DataFrame, day: datetime.date | str) -> DataFrame:
    """Return reviews with a valid date on ``day``."""
    return reviews.filter(
        F.col("date").startswith(parse_day(day).isoformat()) & review_day().isNotNull()
    )


def filter_iso_week(
    reviews: DataFrame, week: int, year: int | None = None
) -> DataFrame:
    """Return reviews with a valid date in the given ISO ``week`` and, if specified, ISO ``year``.

    If ``year`` is omitted, an initial scan of the date column finds the years with reviews in that week.
    """
    filtered = reviews.filter(F.weekofyear(review_day()) == validate_iso_week(week))
    if year is None:
        date_ranges = (
            filtered.groupBy(iso_year(review_day()))
            .agg(F.min("date"), F.max("date"))
            .collect()
        )
    else:
        monday = datetime.date.fromisocalendar(year, 1, 1) + datetime.timedelta(
            weeks=week - 1
        )
        date_ranges = [
            (year, monday, f"{monday + datetime.timedelta(days=6)}T23:59:59")
        ]
    return filtered.filter(
        " OR ".join(
            f"date >= '{start}' AND date <= '{end}'" for _, start, end in date_ranges
        )
        or "false"
    )


def with_calendar(reviews: DataFrame) -> DataFrame:
    """Add ``review_day``, ``iso_year`` and ``iso_week``, which are null if the date is missing or invalid."""
    day = F.col("review_day")
    dated = reviews.withColumn("review_day", review_day())
    return dated.withColumns({"iso_year": iso_year(day), "iso_week": F.weekofyear(day)})


def filter_pending(
    df: DataFrame, processed_df: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the rows whose key is not in ``processed_df``. A null id never matches, so it is always pending.

    ``processed_df`` contains nearly every key, so it is never broadcast, regardless of Spark's size estimate.
    """
    return skew_aware_join(
        df, processed_df.select(*key).distinct().hint("merge"), key, "left_anti"
    ).select(*df.columns)
