"""Streaming aggregations of incoming ratings: hourly totals and bursts of one-star reviews."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from starsift.functions.dates import utc_hour
from starsift.jobs.outcome import log_job_result, require_parameters
from starsift.operators.bursts import find_bursts
from starsift.operators.joins import skew_aware_join
from starsift.operators.merge import MergeSpec
from starsift.operators.pairing import aggregate_by
from starsift.schemas import PRODUCTS
from starsift.sources.catalog import open_table
from starsift.sources.staging import stage_batch
from starsift.sources.table import IdempotencyKey, Table, Version
from starsift.streaming.feeds import deduplicate_messages
from starsift.streaming.run import StreamRunner

BURST_GAP = datetime.timedelta(minutes=30)
BURSTS_SCHEMA = StructType(
    [
        *PRODUCTS,
        StructField("first_at", TimestampType()),
        StructField("last_at", TimestampType()),
        StructField("messages", LongType()),
        StructField("distinct_reviews", LongType()),
    ]
)


def hourly_ratings(
    messages: DataFrame, *, output: str, run: StreamRunner
) -> StreamingQuery:
    """Maintain a table of message counts and mean ratings per market, store and UTC hour.

    Each micro-batch emits updated totals for only the affected hours, including those with late data, and
    upserts them into the table.
    """
    require_parameters(output=output, run=run)
    merge_key = ("hour_start", "market", "store")
    ratings_df = messages.select(
        "message_id",
        "market",
        "store",
        utc_hour("published_at").alias("hour_start"),
        "stars",
    )
    hourly_df = aggregate_by(
        deduplicate_messages(ratings_df),
        ["market", "store", "hour_start"],
        "count(*) AS messages",
        "count_if(stars <= 2) AS low_messages",
        "try_divide(sum(bigint(stars * 100)), 100 * count(stars)) AS mean_stars",
    )
    table = open_table(messages.sparkSession, output)
    table.ensure(hourly_df.schema.toNullable())

    def upsert_batch(batch_df: DataFrame, step: IdempotencyKey) -> None:
        log_job_result(
            "hourly_ratings",
            table,
            MergeSpec(merge_key, null_safe=True).into(
                table, stage_batch(table, batch_df), step
            ),
        )

    return run.each_batch(hourly_df, upsert_batch, mode="update")


def low_star_bursts(
    messages: DataFrame,
    *,
    output: str,
    run: StreamRunner,
    gap: datetime.timedelta = BURST_GAP
) -> StreamingQuery:
    """Maintain a table of bursts per product: sessions of one-star messages at most ``gap`` apart.

    Spark's session windows either drop late rows or emit all sessions with every micro-batch. Instead, messages
    are logged in a side table, and each micro-batch recomputes only the products it contains, starting from the
    earliest burst that one of its messages could extend.
    """
    require_parameters(output=output, run=run)
    table = open_table(messages.sparkSession, output)
    table.ensure(BURSTS_SCHEMA)
    message_log = table.side_table("messages")
    start_times_table = table.side_table("reopened")

    def process_batch(batch_df: DataFrame, step: IdempotencyKey) -> None:
        batch_contents, counts = message_log.write(batch_df)
        if not counts["rows_written"]:
            return
        message_log.extend(batch_contents, counts, step)
        start_times_df = _get_recompute_start_times(
            message_log.scan(batch_contents), table.read(), gap
        )
        written, min_start = start_times_table.write(
            start_times_df, second=F.min(F.unix_seconds("since"))
        )
        recent_df = message_log.read().filter(F.col("second") >= min_start["second"])
        log_job_result(
            "low_star_bursts",
            table,
            _replace_bursts(
                table, recent_df, start_times_table.scan(written), gap, step
            ),
        )

    # Spark writes timestamps without statistics, so the log also stores epoch seconds to enable data skipping.
    epoch_seconds = F.unix_seconds("published_at").alias("second")
    one_star_df = messages.filter("stars = 1 AND product_id IS NOT NULL")
    return run.each_batch(
        one_star_df.select(
            "message_id", "published_at", epoch_seconds, *PRODUCTS.names, "id"
        ),
        process_batch,
    )


def _get_recompute_start_times(
    batch_df: DataFrame, bursts_df: DataFrame, gap: datetime.timedelta
) -> DataFrame:
    """Return the earliest time (``since``) from which bursts may change for each product with new messages."""
    product_key = PRODUCTS.names
    earliest_df = aggregate_by(batch_df, product_key, "min(published_at) AS since")
    affected_df = skew_aware_join(bursts_df, earliest_df, product_key, "inner").filter(
        F.col("last_at") >= F.col("since") - gap
    )
    return aggregate_by(
        earliest_df.union(affected_df.select(*product_key, "first_at")),
        product_key,
        "min(since) AS since",
    )


def _replace_bursts(
    table: Table,
    log_df: DataFrame,
    start_times_df: DataFrame,
    gap: datetime.timedelta,
    step: IdempotencyKey,
) -> Version:
    affected_df = (
        log_df.join(start_times_df, PRODUCTS.names)
        .filter("published_at >= since")
        .drop("since")
        .distinct()
    )

    def select_stale_bursts(bursts_df: DataFrame) -> DataFrame:
        return bursts_df.join(start_times_df, PRODUCTS.names).filter(
            "first_at >= since"
        )

    def recompute_bursts(bursts_df: DataFrame) -> DataFrame:
        unchanged_df = bursts_df.join(start_times_df, PRODUCTS.names, "left").filter(
            "since IS NULL OR first_at < since"
        )
        return unchanged_df.drop("since").unionByName(find_bursts(affected_df, gap))

    return table.rewrite(
        select_stale_bursts, recompute_bursts, BURSTS_SCHEMA, step=step
    )
