"""Repartition and collect helpers that check the size of their input."""

from pyspark.sql import DataFrame, Row

from starsift.sources.files import try_get_file_sizes

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Each Parquet row group is read by one task. Input with enough row groups is returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = try_get_file_sizes(df)
    if (
        file_sizes
        and 2 * sum(size // _ROW_GROUP_BYTES + 1 for size in file_sizes) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
