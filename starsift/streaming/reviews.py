"""Streaming jobs that update reviews and their sentiment from incoming messages or API pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starsift.functions.arrays import nested_literal
from starsift.functions.text import tokens
from starsift.jobs.ingest import stage_records
from starsift.jobs.outcome import log_job_result, require_parameters
from starsift.operators.joins import KeyPrefilter
from starsift.operators.keys import MESSAGE_ORDER, get_latest_messages
from starsift.operators.merge import MergeSpec, delete_by_keys
from starsift.operators.paging import (
    RECORD_ORDER,
    prepare_load_rows,
    get_latest_records,
)
from starsift.operators.pairing import aggregate_per_review
from starsift.operators.privacy import redact_columns
from starsift.schemas import (
    COMPLAINTS,
    KEY_COLUMNS,
    MESSAGES,
    REVIEWS,
    SENTIMENT,
    TEXT_FIELDS,
)
from starsift.scoring import BLANK_TEXT, SentimentScorer
from starsift.session import cached
from starsift.sources.catalog import open_keyed_table
from starsift.sources.staging import (
    ERROR,
    RECORD_COLUMN,
    mark_rejects,
    stage_batch,
    append_null_id_rejects,
)
from starsift.sources.table import IdempotencyKey, Table
from starsift.streaming.feeds import deduplicate_messages
from starsift.streaming.run import StreamRunner

_PASSTHROUGH_COLUMNS = ("message_id", "published_at", "market", "id", *TEXT_FIELDS)
TAGGED_MESSAGES_SCHEMA = StructType(
    [
        *(MESSAGES[name] for name in _PASSTHROUGH_COLUMNS),
        StructField("complaints", StringType()),
    ]
)


def upsert_messages(
    messages: DataFrame, *, reviews: str, run: StreamRunner
) -> StreamingQuery:
    """Upsert each micro-batch of messages into the reviews table, quarantining those with a null id.

    Each row stores the timestamp and ID of its source message, so a late-arriving older message
    cannot overwrite a newer one. No state is held outside the table.
    """
    require_parameters(reviews=reviews, run=run)
    table = open_keyed_table(messages.sparkSession, reviews)
    table.ensure(REVIEWS)

    def upsert_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        staged = stage_batch(
            table,
            append_null_id_rejects(get_latest_messages(batch_df), batch_df),
            keep_rejects=idempotency_key,
        )
        log_job_result(
            "upsert_messages",
            table,
            MergeSpec(newer_by=MESSAGE_ORDER).into(table, staged, idempotency_key),
        )

    return run.each_batch(messages, upsert_batch)


def enrich_pages(
    pages: DataFrame,
    *,
    reviews: str,
    sentiment: str,
    scorer: SentimentScorer,
    run: StreamRunner,
) -> StreamingQuery:
    """Upsert records from incoming pages into the reviews table, and score each new or changed text.

    Each row stores its source position, so the latest record is retained regardless of arrival order. Texts that
    the scorer rejects go to the sentiment quarantine. Blank texts get null scores; for other rejects the sentiment
    row is deleted, leaving them pending for the next sentiment run. Scores are merged before their reviews, so
    if the job stops in between, the replayed batch still detects the same texts as new.
    """
    require_parameters(reviews=reviews, sentiment=sentiment, scorer=scorer, run=run)
    review_table, score_table = (
        open_keyed_table(pages.sparkSession, location)
        for location in (reviews, sentiment)
    )
    review_table.ensure(REVIEWS)
    score_table.ensure(SENTIMENT)

    def upsert_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        with cached(prepare_load_rows(batch_df)) as load_df:
            staged = stage_records(
                review_table,
                get_latest_records(load_df),
                load_df,
                keep_rejects=idempotency_key,
            )
        prefilter = KeyPrefilter(staged.rows, staged.row_count)
        existing_df = prefilter.read(review_table, staged.contents.schema)
        scored_df = scorer(
            _filter_texts_to_score(
                staged.rows, existing_df, prefilter.candidates(score_table.read())
            )
        )
        _merge_scores(score_table, scored_df, idempotency_key)
        log_job_result(
            "enrich_pages",
            review_table,
            MergeSpec(newer_by=RECORD_ORDER).into(
                review_table, staged, idempotency_key
            ),
        )

    return run.each_batch(pages, upsert_batch)


def redact_and_tag(
    messages: DataFrame,
    *,
    output: str,
    run: StreamRunner,
    words: Sequence[str] = COMPLAINTS,
) -> StreamingQuery:
    """Deduplicate messages, redact PII, tag complaint keywords and append the result to a Parquet directory.

    Only message IDs are kept as state, so unredacted text reaches neither the output nor the checkpoint.
    """
    require_parameters(output=output, run=run)
    deduplicated_df = deduplicate_messages(messages.select(*_PASSTHROUGH_COLUMNS))
    tags = F.concat_ws(
        ",", F.array_intersect(nested_literal(words), tokens(F.col("review")))
    )
    tagged_df = redact_columns(deduplicated_df).withColumn("complaints", tags)
    return run.start(
        messages.sparkSession,
        tagged_df.writeStream.format("parquet").option("path", str(output)),
    )


def _merge_scores(
    table: Table, scored_df: DataFrame, idempotency_key: IdempotencyKey
) -> None:
    # Emit two rows per blank text: one without the error to clear old scores, and one with it for the quarantine.
    reject_reasons = F.expr(
        f"explode(IF(error = '{BLANK_TEXT}', array(NULL, error), array(error)))"
    )
    marked_df = mark_rejects(
        scored_df.withColumn("reason", reject_reasons), F.col("reason"), ["date"]
    )
    has_failed = F.col(ERROR) != BLANK_TEXT
    staged = stage_batch(
        table,
        marked_df.select(*SENTIMENT.names, ERROR, RECORD_COLUMN),
        idempotency_key,
        rows_failed=F.count_if(has_failed),
    )
    if failed_count := staged.counts["rows_failed"]:
        delete_by_keys(
            table,
            table.quarantine.scan(staged.rejects)
            .filter(has_failed)
            .select(*KEY_COLUMNS),
            failed_count,
        )
    log_job_result(
        "enrich_pages", table, MergeSpec().into(table, staged, idempotency_key)
    )


def _filter_texts_to_score(
    batch_df: DataFrame, existing_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Return the batch rows to score, excluding stale rows and unchanged texts that already have a score."""
    select_exprs = [
        *KEY_COLUMNS,
        "date",
        "review",
        f"struct({', '.join(RECORD_ORDER)}) AS place",
    ]
    new_df = batch_df.selectExpr(*select_exprs)
    old_df = existing_df.selectExpr(*select_exprs)
    comparison_df = aggregate_per_review(
        old_df.alias("old").join(new_df.alias("new"), KEY_COLUMNS),
        "bool_or(old.place > new.place) AS is_stale",
        "bool_and(old.review <=> new.review) AS is_repeat",
    )
    score_status_df = aggregate_per_review(
        scores_df, "count(sentiment_score) > 0 AS has_score"
    )
    joined_df = new_df.join(comparison_df, KEY_COLUMNS, "left").join(
        score_status_df, KEY_COLUMNS, "left"
    )
    return joined_df.filter("(is_stale OR is_repeat AND has_score) IS NOT TRUE").select(
        *KEY_COLUMNS, "date", "review"
    )
