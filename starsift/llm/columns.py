"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array with an associative function.

    Each pass doubles the stride, which takes O(n log n) steps where repeated appending would take O(n^2).
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: F.when(
                i >= stride, combine(F.get(totals, i - stride), total)
            ).otherwise(total),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
