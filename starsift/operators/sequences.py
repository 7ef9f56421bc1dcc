"""Skew-aware row numbers and lag/lead values for ordered groups of any size.

Spark evaluates each window partition in one task, so hot keys are split into consecutive chunks. Each chunk
is windowed separately, and a small table of chunk sizes and boundary values is used to combine the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.session import materialize

ROWS_PER_CHUNK = 250_000

_MAX_CHUNKS = 200_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned by ``key`` and sorted by ``order``. Rows that match on both are treated as duplicates."""

    key: Sequence[str]
    order: Sequence[str]
    piece_rows: int = ROWS_PER_CHUNK

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Deduplicate and split into regular-key rows and, if any, hot-key rows with a ``_piece`` chunk id."""
        dedup_cols = [*self.key, *self.order]
        hot_keys = (
            df.groupBy(*self.key)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > self.piece_rows)
        )
        hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0]
        if not hot_row_count:
            return [df.repartition(*self.key).dropDuplicates(dedup_cols)]
        hot_keys = materialize(hot_keys, "long-keys")
        regular_df = (
            df.join(hot_keys, list(self.key), "left_anti")
            .repartition(*self.key)
            .dropDuplicates(dedup_cols)
        )
        chunked_df = (
            df.join(hot_keys, list(self.key), "left_semi")
            .dropDuplicates(dedup_cols)
            .repartitionByRange(
                min(math.ceil(hot_row_count / self.piece_rows), _MAX_CHUNKS),
                *dedup_cols,
            )
            .withColumn("_piece", F.spark_partition_id())
        )
        # Range boundaries are sampled, so materialize to keep chunk assignments stable across later passes.
        return [regular_df, materialize(chunked_df, "pieces")]

    def with_neighbours(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add each row's 1-based ``position``, its group's ``length``, and the ``previous`` and ``following`` values.

        ``df`` must be one of the DataFrames returned by :meth:`split`, or a subset of its rows.
        """
        is_chunked = "_piece" in df.columns
        partition_cols = [*self.key, "_piece"] if is_chunked else list(self.key)
        row_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        windowed_df = df.withColumns(
            {
                "position": F.row_number().over(row_window).cast("long"),
                "length": F.count("*").over(row_window.rowsBetween(*full_frame)),
                "previous": F.lag(value_col).over(row_window),
                "following": F.lead(value_col).over(row_window),
            }
        )
        if not is_chunked:
            return windowed_df

        sort_key = F.struct(*self.order)
        cross_chunk_window = Window.partitionBy(*self.key).orderBy("_piece")
        chunk_stats = df.groupBy(*partition_cols).agg(
            F.count("*").alias("rows"),
            F.min_by(value_col, sort_key).alias("first"),
            F.max_by(value_col, sort_key).alias("last"),
        )
        chunk_boundaries = chunk_stats.select(
            *partition_cols,
            (F.sum("rows").over(cross_chunk_window) - F.col("rows")).alias("_offset"),
            F.sum("rows")
            .over(cross_chunk_window.rowsBetween(*full_frame))
            .alias("_length"),
            F.lag("last").over(cross_chunk_window).alias("_before"),
            F.lead("first").over(cross_chunk_window).alias("_after"),
        )
        return windowed_df.join(chunk_boundaries, partition_cols).selectExpr(
            "* EXCEPT (position, length, previous, following, _offset, _length, _before, _after)",
            "position + _offset AS position",
            "_length AS length",
            "IF(position = 1, _before, previous) AS previous",
            "IF(position = length, _after, following) AS following",
        )
