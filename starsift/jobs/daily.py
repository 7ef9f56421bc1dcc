"""Orchestrate the daily pipeline, from ingesting landed API pages to publishing the wide table."""

import datetime
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starsift.functions.dates import validate_iso_week, parse_day
from starsift.functions.labels import topics_from_columns
from starsift.jobs.enrich import classify_texts, enrich_sentiment, select_texts_to_score
from starsift.jobs.ingest import ingest_reviews
from starsift.jobs.outcome import JobResult, log, require_parameters
from starsift.jobs.wide_table import ReviewTables, build_wide_table
from starsift.operators.filters import filter_iso_week
from starsift.operators.wide import Country, validate_countries
from starsift.schemas import COMPLAINTS, NEEDS, REVIEWS
from starsift.scoring import SentimentScorer, TopicScorer
from starsift.session import materialize, temporary_tuning_defaults
from starsift.sources.catalog import open_keyed_table, open_table
from starsift.sources.table import IdempotencyKey, Table

_MAX_CONCURRENT_COUNTRIES = 4


def daily_refresh(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    output: str,
    countries: Sequence[Country],
    today: datetime.date | str,
    iso_week: int | None = None,
    run: str | None = None,
    **options: object,
) -> dict[str, JobResult]:
    """Ingest reviews, score sentiment, classify one ISO week for complaints and needs, and rebuild the wide table.

    ``iso_week`` defaults to the week of ``today``. Each job reads upstream output, and a failure stops the
    pipeline with the previous wide table still published. Each job commits the ``run`` name (by default the
    run date) atomically with its table, so a rerun resumes after the last completed job.
    Returns the results keyed by job name. Additional ``options`` are passed to :func:`load_and_score`.
    """
    require_parameters(tables=tables, output=output, countries=countries, today=today)
    validate_countries(countries)
    run_date = parse_day(today)
    week = (
        run_date.isocalendar().week if iso_week is None else validate_iso_week(iso_week)
    )
    step = IdempotencyKey("daily_refresh", run or run_date.isoformat())
    refresh_tables = (
        partial(refresh_countries, countries=countries)
        if tables.is_per_country()
        else load_and_score
    )
    results = refresh_tables(
        spark, tables=tables, today=run_date, iso_week=week, step=step, **options
    )
    wide_table_job = partial(
        build_wide_table, spark, tables=tables, countries=countries, output=output
    )
    return results | {
        "wide_table": _run_step_once(open_table(spark, output), wide_table_job, step)
    }


def refresh_countries(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    countries: Sequence[Country],
    **options: object,
) -> dict[str, JobResult]:
    """Run :func:`load_and_score` on each country's four tables, which have no ``market`` column.

    Countries are independent, so several run concurrently. Results are keyed by ``<market>/<job>``.
    """
    require_parameters(tables=tables, countries=countries)
    validate_countries(countries)
    tables_by_market = {country.market: tables.of(country) for country in countries}
    locations = [
        location
        for market_tables in tables_by_market.values()
        for location, _ in market_tables.with_schemas()
    ]
    if len(set(locations)) < len(locations):
        raise ValueError("every country needs four tables of its own")
    refresh_tables = inheritable_thread_target(spark)(
        partial(load_and_score, spark, **options)
    )
    with temporary_tuning_defaults(spark), ThreadPoolExecutor(
        _MAX_CONCURRENT_COUNTRIES
    ) as pool:
        futures = {
            market: pool.submit(refresh_tables, tables=market_tables, market=market)
            for market, market_tables in tables_by_market.items()
        }
        return {
            f"{market}/{job_name}": result
            for market, future in futures.items()
            for job_name, result in future.result().items()
        }


def load_and_score(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    pages: str,
    products: DataFrame,
    today: datetime.date | str,
    sentiment_scorer: SentimentScorer,
    topic_scorer: TopicScorer,
    iso_week: int | None = None,
    market: str | None = None,
    step: IdempotencyKey | None = None,
    **ingest_options: object,
) -> dict[str, JobResult]:
    """Ingest landed pages, score sentiment for pending reviews, and classify topics for all reviews or one ISO week."""
    require_parameters(tables=tables, pages=pages, products=products, today=today)
    require_parameters(sentiment_scorer=sentiment_scorer, topic_scorer=topic_scorer)
    reviews, sentiment, needs, complaints = (
        open_keyed_table(spark, location, market)
        for location, _ in tables.with_schemas()
    )
    common_kwargs = {"spark": spark, "reviews": tables.reviews, "market": market}

    @cache
    def load_texts() -> DataFrame:
        reviews_df = reviews.read(REVIEWS)
        return materialize(
            select_texts_to_score(
                reviews_df
                if iso_week is None
                else filter_iso_week(reviews_df, iso_week)
            ),
            "texts",
        )

    def classify(
        table: Table, columns: Sequence[str], step: IdempotencyKey | None
    ) -> JobResult:
        return classify_texts(
            load_texts(),
            table,
            topics_from_columns(columns),
            topic_scorer,
            step,
            all_reviews=iso_week is None,
        )

    ingest_job = partial(
        ingest_reviews,
        **common_kwargs,
        pages=pages,
        products=products,
        today=today,
        **ingest_options,
    )
    sentiment_job = partial(
        enrich_sentiment,
        **common_kwargs,
        sentiment=tables.sentiment,
        scorer=sentiment_scorer,
    )
    jobs = {
        "ingest": (reviews, ingest_job),
        "sentiment": (sentiment, sentiment_job),
        "complaints": (complaints, partial(classify, complaints, COMPLAINTS)),
        "needs": (needs, partial(classify, needs, NEEDS)),
    }
    return {
        job_name: _run_step_once(table, job, step)
        for job_name, (table, job) in jobs.items()
    }


def _run_step_once(
    table: Table, job: Callable[..., JobResult], step: IdempotencyKey | None
) -> JobResult:
    if (current_version := table.version()).has_done(step):
        log.info("the %s is already done in run %s", table, step.name)
        return JobResult(table, current_version)
    return job(step=step)
