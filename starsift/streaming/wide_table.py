"""Incrementally append each review to the wide table once all of its scores have arrived."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.jobs.outcome import log_job_result, require_parameters
from starsift.operators.joins import (
    HotKeys,
    KeyPrefilter,
    count_keys,
    join_on_key,
    with_key_hash,
)
from starsift.operators.wide import Country, validate_countries, select_wide_columns
from starsift.schemas import WIDE, WIDE_REVIEW_COLUMNS
from starsift.session import materialize
from starsift.sources.catalog import open_table
from starsift.sources.contents import is_from_write
from starsift.sources.files import estimate_size_in_bytes
from starsift.sources.table import IdempotencyKey
from starsift.streaming.run import StreamRunner

_BUCKET = ("market", "bucket")

# Materializing a row costs several times as much as counting its key. Once the arrivals table exceeds this multiple
# of the batch size, materializing the rows that match the batch's keys is cheaper than counting and rereading the rest.
_SMALL_BATCH_RATIO = 5


def join_arrivals(
    reviews: DataFrame,
    sentiment: DataFrame,
    needs: DataFrame,
    complaints: DataFrame,
    *,
    countries: Sequence[Country],
    output: str,
    run: StreamRunner,
    buckets: int = 2,
) -> StreamingQuery:
    """Join the four streams, appending each joined row to the wide table when its last input row arrives.

    A matching row can arrive arbitrarily late, so a stream-stream join would hold every review's text in
    state indefinitely, and could not split a hot key. Instead, all rows seen so far are stored in a Parquet side
    table, ``arrivals``. Each micro-batch looks up earlier rows for its keys there, joins them as the batch build
    does, and keeps the results that include a new row. The side table is partitioned by market, hash bucket of
    the id and source stream, and a batch reads only the buckets it has rows for. Increasing ``buckets`` helps
    batches with fewer keys per market than buckets; the count must stay the same for the life of the table.
    """
    require_parameters(countries=countries, output=output, run=run)
    validate_countries(countries)
    table = open_table(reviews.sparkSession, output)
    table.ensure(WIDE, partition_by=["country"])
    arrivals = table.side_table("arrivals")
    streams = {
        "reviews": reviews.select("market", *WIDE_REVIEW_COLUMNS),
        "sentiment": sentiment,
        "needs": needs,
        "complaints": complaints,
    }

    def join_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # The arrivals table is committed last. Until then, a replayed batch sees the same earlier rows as before.
        if (current_version := arrivals.version()).has_done(idempotency_key):
            return
        partition_columns = current_version.contents.partition_by or [
            *_BUCKET,
            "source",
        ]
        bucket_path = F.concat_ws("/", *_BUCKET)
        bucketed_df = batch_df.withColumn(
            "bucket", F.pmod(F.hash("id"), F.lit(buckets))
        ).hint("rebalance", *_BUCKET)
        written, metrics = arrivals.write(
            bucketed_df,
            partition_columns,
            rows_written=F.count("*"),
            folders=F.collect_set(bucket_path),
        )
        new_df = arrivals.scan(written)
        all_arrivals_df = arrivals.scan(current_version.contents.plus(written))
        candidates_df = all_arrivals_df.withColumn(
            "is_new", is_from_write(written)
        ).filter(bucket_path.isin(metrics.pop("folders") or []))
        if estimate_size_in_bytes(
            all_arrivals_df
        ) > _SMALL_BATCH_RATIO * estimate_size_in_bytes(new_df):
            prefiltered_df = KeyPrefilter(new_df, metrics["rows_written"]).candidates(
                candidates_df
            )
            candidates_df = materialize(
                prefiltered_df, "partners", partition_by=["source"]
            )
        joined_df = _join_incremental(candidates_df, metrics["rows_written"], streams)
        log_job_result(
            "join_arrivals",
            table,
            table.append(
                select_wide_columns(joined_df, countries), step=idempotency_key
            ),
        )
        arrivals.extend(written, metrics, idempotency_key)

    tagged_streams = (
        stream_df.withColumn("source", F.lit(name))
        for name, stream_df in streams.items()
    )
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    is_joinable = F.col("id").isNotNull() & F.col("market").isin(
        [country.market for country in countries]
    )
    return run.each_batch(union_df.filter(is_joinable), join_batch)


def _join_incremental(
    df: DataFrame, new_row_count: int, streams: Mapping[str, DataFrame]
) -> DataFrame:
    """Join the rows of each ``source`` by key, keeping results where at least one input row has ``is_new`` set.

    A single count per key finds both the hot keys and the keys that produce output, so other rows are not shuffled.
    """
    hashed_df = with_key_hash(df)
    key_counts_df = count_keys(hashed_df, streams, F.bool_or("is_new").alias("is_new"))
    ready_keys_df = materialize(
        key_counts_df.filter("is_new AND combinations > 0"), "due-keys"
    )
    candidates_df = KeyPrefilter(
        ready_keys_df, new_row_count, ["_key_hash"]
    ).candidates(hashed_df)
    join_inputs = [
        candidates_df.filter(F.col("source") == name).select(
            *stream_df.columns, F.col("is_new").alias(f"new_{name}")
        )
        for name, stream_df in streams.items()
    ]
    joined_df = join_on_key(
        *join_inputs, hot_keys=HotKeys(join_inputs, counted=ready_keys_df)
    )
    return joined_df.filter(" OR ".join(f"new_{name}" for name in streams))
