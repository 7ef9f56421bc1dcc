"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources.files import count_input_files
from starsift.sources.table import Table

FILES_PER_BATCH = 1_000


def read_feed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, recursively. A backlog is processed in bounded micro-batches."""
    if Table(spark, location).is_versioned():
        raise ValueError(
            f"{location} is a versioned table; a stream would not see its rows"
        )
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(str(location))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``message_id``, however late duplicates arrive. State holds ids only, not payloads.

    Streaming deduplication runs only after the shuffle. Messages are therefore deduplicated per input partition
    first, so that many redeliveries of one message do not cause skew on a single task.
    """
    salted_df = messages.withColumn("_salt", F.spark_partition_id()).dropDuplicates(
        ["message_id", "_salt"]
    )
    return salted_df.drop("_salt").dropDuplicates(["message_id"])


def replay_as_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    location: str,
    batches: int = 3,
) -> DataFrame:
    """Replay stored Parquet rows, unchanged, in several micro-batches, as when backfilling a new pipeline.

    Rows are distributed round-robin across files at ``location``, so even a single source file spans several batches.
    """
    source_df = spark.read.schema(schema).parquet(source)
    batched_df = source_df.selectExpr(
        "*", f"_metadata.row_index % {batches} AS delivery"
    )
    batched_df.write.partitionBy("delivery").parquet(location)
    file_count = count_input_files(spark.read.schema(schema).parquet(location))
    return read_feed(spark, location, schema, max(1, math.ceil(file_count / batches)))
