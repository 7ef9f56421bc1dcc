"""Load reviews from landed API pages into the reviews table.

A load also maintains side tables: ``staging`` for its batch, ``quarantine`` for bad pages and records with a null id,
``fetches`` for how far each fetch was read, and ``starts`` for each run's watermarks and start days.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import parse_day, utc_day
from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.filters import filter_tracked_products
from starsift.operators.joins import skew_aware_join
from starsift.operators.marks import is_on_or_after_start_day, plan_load
from starsift.operators.merge import MergeSpec
from starsift.operators.paging import (
    filter_loadable_records,
    faults,
    prepare_load_rows,
    get_latest_records,
    summarize_fetches,
)
from starsift.operators.privacy import redact_columns
from starsift.operators.sizes import collect_at_most, repartition_small_input
from starsift.schemas import DATED_PAGES, PAGES, PRODUCTS, REVIEWS, TEXT_FIELDS
from starsift.session import cached, materialize
from starsift.sources.catalog import open_keyed_table, open_table
from starsift.sources.pages import EMPTY, FAILED, MALFORMED, explode_pages, parse_pages
from starsift.sources.staging import ERROR, NULL_ID, Staged, stage_batch, append_rejects
from starsift.sources.table import IdempotencyKey, Table

MAX_CATCH_UP_DAYS = 10_000

_IS_FIRST_IN_PAGE = "coalesce(pos, 0) = 0"


class IncompleteFetchError(Exception):
    """A fetch stopped before its last page, so loading it could advance the watermark past unread reviews."""


def ingest_reviews(
    spark: SparkSession,
    *,
    reviews: str,
    pages: str,
    products: DataFrame,
    today: datetime.date | str,
    lookback_days: int = 1,
    per_product: bool = False,
    fetched_since: datetime.date | str | None = None,
    redact: bool = False,
    strict: bool = False,
    market: str | None = None,
    step: IdempotencyKey | None = None,
) -> JobResult:
    """Upsert new and edited reviews of the tracked ``products`` into the table at ``reviews``.

    Each fetch is read up to its first missing, failed, malformed or empty page; with ``strict``, stopping at
    anything but an empty page fails the run. Records on or after the start day are loaded (see ``plan_load``), and
    each review's latest record overwrites the existing row. A missing table is treated as empty. ``fetched_since``
    skips fetches with no page landed on or after that UTC day. With ``redact``, PII is removed before anything is
    written, and raw text is omitted from the quarantine. With ``market``, the table holds only that market and
    has no ``market`` column.
    """
    require_parameters(reviews=reviews, pages=pages, products=products, today=today)
    table = open_keyed_table(spark, reviews, market)
    tracked_products = (
        products.filter(F.col("market") == market) if market else products
    )
    load_plan = _log_start_days(
        table, tracked_products, parse_day(today), lookback_days, per_product, step
    )
    raw_pages = _filter_fetched_since(open_table(spark, pages), fetched_since)
    planned_pages = repartition_small_input(raw_pages).join(
        load_plan.select(*PRODUCTS.names, "start_day"), PRODUCTS.names
    )

    with cached(
        _select_required_lines(planned_pages, keep_raw=not redact)
    ) as page_rows:
        fetches, counts = _report_fetches(table, page_rows)
        if strict and counts["fetches_broken"]:
            raise IncompleteFetchError(
                f"{counts['fetches_broken']} fetches broke off; see the fetches table of {reviews}"
            )
        batch = _build_review_batch(
            filter_loadable_records(
                page_rows.filter("is_due"), fetches, counts["pages_skipped"]
            )
        )
        staged = stage_records(
            table, redact_columns(batch) if redact else batch, page_rows
        )
    return log_job_result(
        "ingest_reviews",
        table,
        MergeSpec().into(table, staged.counting(**counts), step),
    )


def catch_up(
    spark: SparkSession,
    *,
    reviews: str,
    pages: str,
    products: DataFrame,
    lookback_days: int = 1,
    run: str = "catch_up",
) -> JobResult:
    """Backfill the daily loads missed during an outage, each starting from the previous load's watermarks.

    A fetch is assigned to the UTC day on which its first page landed. Pages are parsed once for all days.
    Each day's progress is committed with its merge, so a rerun with the same ``run`` name resumes at
    the first unfinished day.
    """
    require_parameters(reviews=reviews, pages=pages, products=products, run=run)
    table = open_keyed_table(spark, reviews)
    raw_pages = open_table(spark, pages).read(PAGES)
    fetch_days = raw_pages.groupBy("fetch_id").agg(
        F.min(utc_day("fetched_at")).alias("run_day")
    )
    if last_completed_day := table.version().progress.get(run):
        fetch_days = fetch_days.filter(F.col("run_day") > parse_day(last_completed_day))
    page_rows = skew_aware_join(
        prepare_load_rows(
            filter_tracked_products(repartition_small_input(raw_pages), products)
        ),
        fetch_days,
        ["fetch_id"],
        "inner",
    )
    page_rows = materialize(page_rows, "catch-up", partition_by=["run_day"])
    fetches, total_counts = _report_fetches(table, page_rows)
    aggregates = [expr.alias(name) for name, expr in _build_fetch_aggregates().items()]
    daily_counts = (
        fetches.join(fetch_days, "fetch_id").groupBy("run_day").agg(*aggregates)
    )

    for row in sorted(
        collect_at_most(daily_counts, MAX_CATCH_UP_DAYS, "days to catch up on")
    ):
        counts = row.asDict()
        day = counts.pop("run_day")
        step = IdempotencyKey(run, day.isoformat())
        load_plan = _log_start_days(table, products, day, lookback_days, False, step)
        day_rows = page_rows.filter(F.col("run_day") == day)
        start_days = load_plan.selectExpr(
            "market", "product_id AS requested_product", "start_day"
        )
        eligible_records = day_rows.join(
            start_days, ["market", "requested_product"]
        ).filter(is_on_or_after_start_day())
        batch = _build_review_batch(
            filter_loadable_records(
                eligible_records, fetches, total_counts["pages_skipped"]
            )
        )
        staged = stage_records(table, batch, day_rows, keep_rejects=step)
        log_job_result(
            f"catch_up {day}",
            table,
            MergeSpec().into(table, staged.counting(**counts), step),
        )
    return JobResult(table, table.ensure(REVIEWS))


def quarantine_faults(spark: SparkSession, *, pages: str, output: str) -> JobResult:
    """Validate all landed pages and records, and write the deduplicated errors with their raw body or record."""
    require_parameters(pages=pages, output=output)
    table = open_table(spark, output)
    errors = faults(
        explode_pages(
            parse_pages(repartition_small_input(open_table(spark, pages).read(PAGES)))
        )
    )
    deduplicated = errors.dropDuplicates(["fetch_id", "page", "pos", "reason"])
    return log_job_result("quarantine_faults", table, table.replace(deduplicated))


def stage_records(
    table: Table,
    batch: DataFrame,
    page_rows: DataFrame,
    keep_rejects: IdempotencyKey | None = None,
) -> Staged:
    """Stage a batch, and quarantine the bad pages and null-id records in its ``page_rows``."""
    is_bad_page = F.col("state").isin(FAILED, MALFORMED)
    error = F.col(ERROR)
    rejects = page_rows.filter(is_bad_page | F.expr("pos IS NOT NULL AND id IS NULL"))
    reject_details = rejects.select(
        "market", "id", "fetch_id", "page", "pos", "state", "raw"
    ).distinct()
    return stage_batch(
        table,
        append_rejects(
            batch,
            reject_details,
            F.when(is_bad_page, F.col("state")).otherwise(NULL_ID),
        ),
        keep_rejects,
        bad_pages=F.count_if(error != NULL_ID),
        records_without_id=F.count_if(error == NULL_ID),
    )


def _filter_fetched_since(pages: Table, day: datetime.date | str | None) -> DataFrame:
    """Return all pages of the fetches with at least one page on or after the given UTC day."""
    if day is None:
        return pages.read(PAGES)

    def read_pages_since(start_day: datetime.date) -> DataFrame:
        raw_pages = pages.read(DATED_PAGES).filter(
            F.isnull("fetch_day") | (F.col("fetch_day") >= start_day)
        )
        return raw_pages.filter(utc_day("fetched_at") >= start_day).drop("fetch_day")

    recent_fetch_ids = read_pages_since(parse_day(day)).select("fetch_id").distinct()
    # Finding the earliest day of these fetches reads no response bodies, and lets the load prune all older files.
    earliest_day = (
        pages.read(PAGES)
        .join(recent_fetch_ids, "fetch_id", "left_semi")
        .agg(F.min(utc_day("fetched_at")))
        .first()[0]
    )
    return skew_aware_join(
        read_pages_since(earliest_day or parse_day(day)),
        recent_fetch_ids,
        ["fetch_id"],
        "left_semi",
    )


def _select_required_lines(planned_pages: DataFrame, keep_raw: bool) -> DataFrame:
    """Return records on or after their page's ``start_day``, plus rejects and each page's first row with text nulled."""
    page_rows = prepare_load_rows(planned_pages, keep_raw).withColumn(
        "is_due", is_on_or_after_start_day()
    )
    required_rows = page_rows.filter(f"is_due OR id IS NULL OR {_IS_FIRST_IN_PAGE}")
    return required_rows.withColumns(
        {name: F.expr(f"IF(is_due, {name}, NULL)") for name in TEXT_FIELDS}
    )


def _log_start_days(
    table: Table,
    products: DataFrame,
    today: datetime.date,
    lookback_days: int,
    per_product: bool,
    step: IdempotencyKey | None,
) -> DataFrame:
    existing_df = table.read_or_empty(REVIEWS)
    starts_table = table.side_table("starts")
    plan = plan_load(
        existing_df,
        products,
        today,
        lookback_days=lookback_days,
        per_product=per_product,
    )
    contents, counts = starts_table.write(plan.withColumn("run_day", F.lit(today)))
    starts_table.extend(contents, counts, step)
    return starts_table.scan(contents)


def _build_fetch_aggregates() -> dict[str, Column]:
    return {
        "pages_read": F.sum("pages_read"),
        "records_read": F.sum("records_read"),
        "pages_skipped": F.sum("pages_skipped"),
        "fetches_broken": F.count_if(F.col("stop_reason") != EMPTY),
    }


def _report_fetches(
    table: Table, page_rows: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    fetches_table = table.side_table("fetches")
    pages = page_rows.filter(_IS_FIRST_IN_PAGE).withColumn(
        "product_id", F.col("requested_product")
    )
    contents, counts = fetches_table.write(
        summarize_fetches(pages), **_build_fetch_aggregates()
    )
    fetches_table.publish(contents, counts)
    return fetches_table.scan(contents), counts


def _build_review_batch(records: DataFrame) -> DataFrame:
    return get_latest_records(records).select(*REVIEWS.names)
