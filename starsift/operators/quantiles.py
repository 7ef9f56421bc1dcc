"""Approximate percentiles using mergeable sketches, to avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal

# The relative rank error of a sketch is at most 1 / ACCURACY.
ACCURACY = 10_000
_SKETCH_POINTS = 500


def approx_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the exact non-null count ``n`` and an ``estimate`` (always an input value) per group and ``percent``."""
    fractions = nested_literal([percent / 100 for percent in percents], "array<double>")
    sketches = df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(value_col, fractions, ACCURACY).alias("estimates"),
    )
    exploded = sketches.select(
        *by, "n", F.posexplode("estimates").alias("index", "estimate")
    )
    return exploded.select(
        *by,
        F.get(nested_literal(percents, "array<int>"), "index").alias("percent"),
        "n",
        "estimate",
    )


def approx_weighted_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Like :func:`approx_percentiles`, with frequency weights from ``weight_col``. Rank error is at most 0.25%.

    Spark's sketch does not support weights, so each weight is decomposed into powers of two and the rows for
    each power are sketched separately at 500 evenly spaced ranks. Each group's sketches (at most 63) are then
    merged by cumulative weight.
    """
    powers = f"filter(sequence(0, length(bin({weight_col})) - 1), power -> bit_get({weight_col}, power) = 1)"
    ranks = nested_literal(
        [(point + 0.5) / _SKETCH_POINTS for point in range(_SKETCH_POINTS)],
        "array<double>",
    )
    sketches = (
        df.filter(F.col(value_col).isNotNull())
        .selectExpr(*by, value_col, f"explode({powers}) AS power")
        .groupBy(*by, "power")
        .agg(
            F.expr("shiftleft(count(*), power) AS mass"),
            F.percentile_approx(value_col, ranks, ACCURACY).alias("points"),
        )
    )
    group_window = Window.partitionBy(*by)
    return (
        sketches.withColumn("n", F.sum("mass").over(group_window))
        .select(*by, "n", "mass", F.explode("points").alias("point"))
        .withColumn(
            "reached",
            F.sum(F.col("mass").cast("double")).over(group_window.orderBy("point")),
        )
        .withColumn("percent", F.explode(nested_literal(percents, "array<int>")))
        .filter(f"reached * 100 >= double(n) * {_SKETCH_POINTS} * percent")
        .groupBy(*by, "percent", "n")
        .agg(F.min("point").alias("estimate"))
    )
