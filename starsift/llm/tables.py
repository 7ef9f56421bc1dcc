"""Helpers for materializing intermediate tables, bounded sampling and deduplicating by document id."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.session import materialize, temporary_config

_MATERIALISATION_CONF = {
    # Upstream shuffle files are no longer needed once the result is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: rows are whole documents, and both the JVM and the Python worker hold a batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it is computed once and survives executor loss."""
    with temporary_config(df.sparkSession, _MATERIALISATION_CONF):
        return materialize(df, name)


def choose_group_count(
    spark: SparkSession, total_size: int | None, group_size: int
) -> int:
    """Return the number of groups of about ``group_size`` needed for ``total_size``, with at least one per core."""
    return max(
        math.ceil((total_size or 0) / group_size), spark.sparkContext.defaultParallelism
    )


def sample_at_most(df: DataFrame, limit: int, key: Column) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, in hash order, regardless of partitioning."""
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 1)
    # Prefilter so that each task does not send a full sample to the final merge task.
    fraction = (1.2 * limit + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(limit)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the maximum ``text`` among duplicates."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    if texts.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return texts
    return stored(
        texts.groupBy("doc_id").agg(F.max("text").alias("text")), "unique-documents"
    )
