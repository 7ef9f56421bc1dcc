"""Reshape topic scores between long model output (a row per review and label) and wide tables (a column per label)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.functions.labels import is_valid_label_name, normalize_label
from starsift.operators.sizes import collect_at_most

MAX_LABEL_COLUMNS = 1_000


def with_column_name(scores: DataFrame) -> DataFrame:
    """Add the normalized ``label`` as ``column_name``."""
    return scores.withColumn("column_name", normalize_label(F.col("label")))


def collect_label_columns(scores: DataFrame) -> list[str]:
    """Return a batch's valid column names, sorted. Raise ``ValueError`` if they exceed ``MAX_LABEL_COLUMNS``."""
    labels = with_column_name(scores.select("label").distinct())
    valid_names = (
        labels.filter(is_valid_label_name(F.col("column_name")))
        .select("column_name")
        .distinct()
    )
    return sorted(
        name
        for (name,) in collect_at_most(
            valid_names, MAX_LABEL_COLUMNS, "topic columns in one batch"
        )
    )


def pivot_scores(scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot on ``column_name`` to one row per review, with the maximum score for each column or null if absent."""
    if not columns:
        return scores.select("market", "id").distinct()
    name, score = F.col("column_name"), F.col("score")
    return scores.groupBy("market", "id").agg(
        *(F.max(F.when(name == column, score)).alias(column) for column in columns)
    )


def build_label_report(scores: DataFrame) -> DataFrame:
    """Report each label's column name, row count and whether it is safe to merge, per ``topic_table``.

    A label is ``unusable`` if its column name is invalid, and ``shared`` if it collides with another label's.
    """
    labels = with_column_name(
        scores.groupBy("topic_table", "label").agg(F.count("*").alias("row_count"))
    )
    is_valid = is_valid_label_name(F.col("column_name"))
    # Many invalid labels can normalize to the same name, so also partition them by label to avoid skew.
    column_window = Window.partitionBy(
        "topic_table", "column_name", F.when(~is_valid, F.col("label"))
    )
    status = (
        F.when(~is_valid, "unusable")
        .when(F.count("*").over(column_window) > 1, "shared")
        .otherwise("ok")
    )
    return labels.select(
        "topic_table", "label", "column_name", status.alias("status"), "row_count"
    )


def explode_topic_scores(scored: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Explode a topic scorer's ``scores`` array into one row per topic, with its ``label`` and ``score``."""
    exploded = scored.selectExpr(
        "* EXCEPT (scores)", "posexplode_outer(scores) AS (_topic, score)"
    )
    labelled = exploded.filter("_topic IS NOT NULL").withColumn(
        "label", F.get(nested_literal(topics), "_topic")
    )
    return labelled.selectExpr("* EXCEPT (_topic, score)", "score")


def select_best_topic(scored: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Replace a topic scorer's ``scores`` with the highest-scoring ``label`` and its softmax ``probability``.

    Ties resolve to the first topic in ``topics``. The label is null if no score is positive.
    """
    max_score = F.col("_best")
    label = F.try_element_at(
        nested_literal(topics), F.array_position("scores", max_score).cast("int")
    )
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        scored.withColumn("_best", F.array_max("scores"))
        .withColumns(
            {
                "label": F.when(max_score > 0, label),
                "probability": 1 / softmax_denominator,
            }
        )
        .drop("scores", "_best")
    )
