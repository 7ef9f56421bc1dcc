"""Command-line interface with one subcommand per job, intended for schedulers. Jobs print their counts as JSON."""

import argparse
import datetime
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from types import SimpleNamespace as Options

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.functions.dates import parse_day
from starsift.jobs import (
    daily,
    enrich,
    erase,
    fetch,
    ingest,
    maintenance,
    upsert,
    wide_table,
)
from starsift.jobs.outcome import JobResult
from starsift.learning import lexicon, text_models
from starsift.operators.wide import Country, collect_countries
from starsift.plans.catalog import QUERIES
from starsift.scoring import SentimentScorer, TopicScorer
from starsift.scoring.entailment import EntailmentScorer
from starsift.scoring.lexicon import LexiconScorer
from starsift.scoring.linear import LinearSentimentScorer, LinearTopicScorer
from starsift.scoring.overlap import score_word_overlap
from starsift.scoring.service import ServiceScorer
from starsift.session import build_session
from starsift.sources.api import HttpPageClient
from starsift.sources.catalog import open_table
from starsift.sources.table import MAIN
from starsift.streaming import ratings as rating_streams
from starsift.streaming import reviews as review_streams
from starsift.streaming.feeds import read_feed
from starsift.streaming.run import StreamRunner
from starsift.streaming.wide_table import join_arrivals

_OPTIONS = {
    "reviews": {"help": "location of the reviews table"},
    "sentiment": {"help": "location of the sentiment table"},
    "needs": {"help": "location of the needs table"},
    "complaints": {"help": "location of the complaints table"},
    "scores": {"help": "location of a topic table"},
    "pages": {"help": "location of the landed API pages"},
    "messages": {"help": "location of the review messages"},
    "batch": {"help": "location of the scores to merge"},
    "products": {"help": "location of the tracked products"},
    "markets": {"help": "location of the country list"},
    "wide": {"help": "location of the wide table"},
    "table": {"help": "location of a table"},
    "output": {"help": "location to write to"},
    "today": {
        "type": parse_day,
        "help": "the day of the run, YYYY-MM-DD; by default the current UTC day",
    },
    "lookback-days": {
        "type": int,
        "default": 1,
        "help": "days of overlap before the newest stored review",
    },
    "per-product": {
        "action": "store_true",
        "help": "keep one mark per product instead of one per market",
    },
    "fetched-since": {
        "type": parse_day,
        "help": "skip fetches that had fully landed before this UTC day",
    },
    "redact": {
        "action": "store_true",
        "help": "remove personal data before anything is stored",
    },
    "strict": {"action": "store_true", "help": "fail if a fetch broke off"},
    "url": {"help": "address of the review API; may hold {market}"},
    "token-variable": {
        "help": "name of the environment variable that holds the API's bearer token"
    },
    "connections": {
        "type": int,
        "help": "number of tasks that call the API or service",
    },
    "look-ahead": {
        "type": int,
        "default": 0,
        "help": "further pages to request with each page of a product",
    },
    "market": {
        "help": "the market whose own tables these are, if they have no market column"
    },
    "lexicon": {"help": "score sentiment with the word weights at this location"},
    "sentiment-model": {
        "help": "score sentiment with the learned model at this location"
    },
    "service": {
        "help": "score sentiment with the client that this module:function returns"
    },
    "topics": {"nargs": "+", "help": "the topics to score"},
    "topic-model": {
        "help": "score topics with the linear model at this location instead of by word overlap"
    },
    "entailment-model": {
        "help": "score topics with the ONNX entailment model in this folder"
    },
    "iso-week": {"type": int, "help": "classify only this ISO week"},
    "iso-year": {"type": int, "help": "the year of --iso-week; by default every year"},
    "day": {"type": parse_day, "help": "classify only this day"},
    "only-pending": {
        "action": "store_true",
        "help": "skip reviews that have a score for every topic",
    },
    "held-out-from": {
        "type": parse_day,
        "help": "train on reviews before this day and test on the rest",
    },
    "run": {"help": "name of the run; repeating a name resumes that run"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "sort-by": {"nargs": "+", "default": (), "help": "columns to sort the files by"},
    "part": {
        "default": MAIN,
        "help": "a side table instead of the table itself, such as quarantine",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder that holds the tables as <name>.parquet"},
}
_REVIEW_TABLE_OPTIONS = "reviews sentiment needs complaints"
_FETCH_OPTIONS = "connections look-ahead lookback-days per-product"
_LOAD_OPTIONS = "lookback-days per-product fetched-since redact strict"
_SENTIMENT_SCORER_OPTIONS = "lexicon sentiment-model service connections"
_TOPIC_SCORER_OPTIONS = "topic-model entailment-model"

Handler = Callable[[SparkSession, Options], object]

_parser = argparse.ArgumentParser(
    prog="starsift",
    description="Load, score and analyse app-store reviews.",
    epilog="A location is a path, a URI, or table:database.name for a table of the session's catalog.",
)
_parser.add_argument(
    "--master", help="Spark master, such as local[8]; leave it out under spark-submit"
)
_parser.add_argument(
    "--conf", action="append", default=[], metavar="KEY=VALUE", help="a Spark setting"
)
_subcommands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        subparser = _subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **_OPTIONS[option]
            )
        subparser.set_defaults(handler=handler)
        return handler

    return register


@_register_command(
    "fetch", "url pages reviews products", f"today token-variable {_FETCH_OPTIONS}"
)
def _fetch(spark: SparkSession, given: Options) -> JobResult:
    """Paginate through the review API and land the raw responses."""
    headers = (
        {"Authorization": f"Bearer {os.environ[given.token_variable]}"}
        if given.token_variable
        else {}
    )
    client = HttpPageClient(given.url, headers)
    options = _select_options(given, f"pages reviews {_FETCH_OPTIONS}")
    return fetch.fetch_pages(
        spark,
        products=_read_products(spark, given),
        today=_resolve_run_date(given),
        connect=lambda: client,
        **options,
    )


@_register_command("ingest", "pages reviews products", f"today market {_LOAD_OPTIONS}")
def _ingest(spark: SparkSession, given: Options) -> JobResult:
    """Load new and edited reviews from landed pages."""
    options = _select_options(given, f"pages reviews market {_LOAD_OPTIONS}")
    return ingest.ingest_reviews(
        spark,
        products=_read_products(spark, given),
        today=_resolve_run_date(given),
        **options,
    )


@_register_command("catch-up", "pages reviews products run", "lookback-days")
def _catch_up(spark: SparkSession, given: Options) -> JobResult:
    """Backfill the daily loads missed during an outage."""
    return ingest.catch_up(
        spark,
        products=_read_products(spark, given),
        **_select_options(given, "pages reviews run lookback-days"),
    )


@_register_command("check-pages", "pages output")
def _check_pages(spark: SparkSession, given: Options) -> JobResult:
    """Validate the landed pages and write all errors to a table."""
    return ingest.quarantine_faults(spark, **_select_options(given, "pages output"))


@_register_command(
    "sentiment", "reviews sentiment", f"market {_SENTIMENT_SCORER_OPTIONS}"
)
def _score_sentiment(spark: SparkSession, given: Options) -> JobResult:
    """Score the reviews that have no sentiment score yet."""
    options = _select_options(given, "reviews sentiment market")
    return enrich.enrich_sentiment(
        spark, scorer=_build_sentiment_scorer(spark, given), **options
    )


@_register_command("rescore", "reviews messages sentiment", _SENTIMENT_SCORER_OPTIONS)
def _rescore(spark: SparkSession, given: Options) -> JobResult:
    """Recompute sentiment for reviews whose text is changed by incoming messages."""
    tables = _select_options(given, "reviews messages sentiment")
    return enrich.rescore_edited(
        spark, scorer=_build_sentiment_scorer(spark, given), **tables
    )


@_register_command(
    "topics",
    "reviews scores topics",
    f"iso-week iso-year day only-pending market {_TOPIC_SCORER_OPTIONS}",
)
def _topics(spark: SparkSession, given: Options) -> JobResult:
    """Classify reviews against a list of topics."""
    options = _select_options(
        given, "reviews scores topics iso-week iso-year day only-pending market"
    )
    return enrich.enrich_topics(
        spark, scorer=_build_topic_scorer(spark, given), **options
    )


@_register_command("wide-table", f"{_REVIEW_TABLE_OPTIONS} markets output", "messages")
def _build_wide_table(spark: SparkSession, given: Options) -> JobResult:
    """Rebuild the wide table, or update it incrementally from --messages."""
    options = {
        "tables": _get_review_tables(given),
        "countries": _read_countries(spark, given),
        "output": given.output,
    }
    if given.messages:
        return wide_table.refresh_wide_table(
            spark, messages=_read_messages(spark, given), **options
        )
    return wide_table.build_wide_table(spark, **options)


@_register_command(
    "daily",
    f"pages {_REVIEW_TABLE_OPTIONS} products markets output",
    f"today iso-week run {_LOAD_OPTIONS} {_SENTIMENT_SCORER_OPTIONS} {_TOPIC_SCORER_OPTIONS}",
)
def _run_daily(spark: SparkSession, given: Options) -> dict[str, JobResult]:
    """Run the ingest, sentiment, topic and wide table jobs in order, resuming an interrupted run."""
    return daily.daily_refresh(
        spark,
        tables=_get_review_tables(given),
        products=_read_products(spark, given),
        countries=_read_countries(spark, given),
        today=_resolve_run_date(given),
        sentiment_scorer=_build_sentiment_scorer(spark, given),
        topic_scorer=_build_topic_scorer(spark, given),
        **_select_options(given, f"pages output iso-week run {_LOAD_OPTIONS}"),
    )


@_register_command("merge-reviews", "reviews messages")
def _merge_reviews(spark: SparkSession, given: Options) -> JobResult:
    """Merge review messages into the reviews table."""
    return upsert.upsert_reviews(
        spark, reviews=given.reviews, messages=_read_messages(spark, given)
    )


@_register_command("merge-sentiment", "sentiment batch")
def _merge_sentiment(spark: SparkSession, given: Options) -> JobResult:
    """Merge externally computed scores into the sentiment table."""
    batch_df = open_table(spark, given.batch).read(schemas.SENTIMENT)
    return upsert.upsert_sentiment(spark, sentiment=given.sentiment, batch=batch_df)


@_register_command("merge-topics", "scores batch")
def _merge_topics(spark: SparkSession, given: Options) -> JobResult:
    """Merge externally computed label scores into a topic table."""
    batch_df = open_table(spark, given.batch).read(schemas.LABEL_SCORES)
    return upsert.upsert_topics(spark, scores=given.scores, batch=batch_df)


@_register_command("dedup", "reviews")
def _dedup(spark: SparkSession, given: Options) -> JobResult:
    """Deduplicate the reviews table, keeping one row per review."""
    return maintenance.deduplicate_reviews(spark, reviews=given.reviews)


@_register_command("redact", "reviews", "output")
def _redact(spark: SparkSession, given: Options) -> JobResult:
    """Redact PII from reviews and write to --output, or redact a catalog table in place if it is omitted."""
    if not given.output:
        return maintenance.redact_named_table(spark, reviews=given.reviews)
    return maintenance.redact_reviews(spark, **_select_options(given, "reviews output"))


@_register_command("erase", f"{_REVIEW_TABLE_OPTIONS} wide markets messages")
def _erase(spark: SparkSession, given: Options) -> list[dict]:
    """Purge deleted reviews from all five tables."""
    sources = {
        "tables": _get_review_tables(given),
        "countries": _read_countries(spark, given),
        "messages": _read_messages(spark, given),
    }
    return [
        row.asDict()
        for row in erase.erase_deleted(spark, wide=given.wide, **sources).collect()
    ]


@_register_command("export", "reviews output")
def _export(spark: SparkSession, given: Options) -> JobResult:
    """Export reviews partitioned by market and ISO week."""
    return maintenance.export_by_week(spark, **_select_options(given, "reviews output"))


@_register_command("compact", "table", "sort-by part")
def _compact(spark: SparkSession, given: Options) -> JobResult:
    """Compact a table into a small number of evenly sized files."""
    return maintenance.compact(
        spark, location=given.table, **_select_options(given, "sort-by part")
    )


@_register_command("status", "table", "part")
def _show_status(spark: SparkSession, given: Options) -> dict:
    """Show a table's latest write counts, writer progress and data directories."""
    table = open_table(spark, given.table)
    current_version = (
        table if given.part == MAIN else table.side_table(given.part)
    ).version()
    return {
        **current_version.counts,
        "progress": current_version.progress,
        "folders": current_version.contents.paths,
    }


@_register_command("learn-lexicon", "reviews output")
def _learn_lexicon(spark: SparkSession, given: Options) -> JobResult:
    """Learn word weights from star ratings, for use with --lexicon."""
    return lexicon.learn_lexicon(
        open_table(spark, given.reviews).read(schemas.REVIEWS), output=given.output
    )


@_register_command("learn-sentiment", "reviews sentiment held-out-from output")
def _learn_sentiment(spark: SparkSession, given: Options) -> None:
    """Train a model on the stored sentiment scores, for use with --sentiment-model."""
    reviews_df = open_table(spark, given.reviews).read(schemas.REVIEWS)
    scores_df = open_table(spark, given.sentiment).read(schemas.SENTIMENT)
    training_result = text_models.train_sentiment_model(
        reviews_df, scores_df, model=given.output, held_out_from=given.held_out_from
    )
    training_result.quality.show()


@_register_command("learn-topics", "reviews scores held-out-from output")
def _learn_topics(spark: SparkSession, given: Options) -> None:
    """Train a model on a topic table, for use with --topic-model."""
    reviews_df = open_table(spark, given.reviews).read(schemas.REVIEWS)
    scores_df = open_table(spark, given.scores).read()
    labels = [name for name in scores_df.columns if name not in schemas.KEY_COLUMNS]
    options = {
        "model": given.output,
        "held_out_from": given.held_out_from,
        "labels": labels,
    }
    text_models.train_topic_model(reviews_df, scores_df, **options).quality.show(
        len(labels)
    )


@_register_command(
    "stream-pages",
    "pages reviews sentiment checkpoint",
    f"interval {_SENTIMENT_SCORER_OPTIONS}",
)
def _stream_pages(spark: SparkSession, given: Options) -> None:
    """Upsert and score reviews as page files land."""
    pages_table = open_table(spark, given.pages)
    pages_stream = read_feed(
        spark,
        pages_table.all_writes() if pages_table.is_versioned() else given.pages,
        schemas.PAGES,
    )
    scorer = _build_sentiment_scorer(spark, given)
    tables = _select_options(given, "reviews sentiment")
    review_streams.enrich_pages(
        pages_stream, scorer=scorer, run=_build_stream_config(given), **tables
    ).awaitTermination()


@_register_command("stream-reviews", "messages reviews checkpoint", "interval")
def _stream_reviews(spark: SparkSession, given: Options) -> None:
    """Upsert the message stream into the reviews table."""
    review_streams.upsert_messages(
        _read_message_stream(spark, given),
        reviews=given.reviews,
        run=_build_stream_config(given),
    ).awaitTermination()


@_register_command("stream-tags", "messages output checkpoint", "interval")
def _stream_tags(spark: SparkSession, given: Options) -> None:
    """Deduplicate incoming messages, redact PII and tag them with complaint labels."""
    review_streams.redact_and_tag(
        _read_message_stream(spark, given),
        output=given.output,
        run=_build_stream_config(given),
    ).awaitTermination()


@_register_command("stream-hours", "messages output checkpoint", "interval")
def _stream_hours(spark: SparkSession, given: Options) -> None:
    """Aggregate incoming messages into hourly counts and ratings."""
    rating_streams.hourly_ratings(
        _read_message_stream(spark, given),
        output=given.output,
        run=_build_stream_config(given),
    ).awaitTermination()


@_register_command("stream-bursts", "messages output checkpoint", "interval")
def _stream_bursts(spark: SparkSession, given: Options) -> None:
    """Detect bursts of one-star messages and write them to a table."""
    rating_streams.low_star_bursts(
        _read_message_stream(spark, given),
        output=given.output,
        run=_build_stream_config(given),
    ).awaitTermination()


@_register_command(
    "stream-wide-table",
    f"{_REVIEW_TABLE_OPTIONS} markets output checkpoint",
    "interval",
)
def _stream_wide_table(spark: SparkSession, given: Options) -> None:
    """Add reviews to the wide table as review and score files land in the four source directories."""
    streams = [
        read_feed(spark, *source) for source in _get_review_tables(given).with_schemas()
    ]
    join_arrivals(
        *streams,
        countries=_read_countries(spark, given),
        output=given.output,
        run=_build_stream_config(given),
    ).awaitTermination()


@_register_command("query", "name data", "output")
def _run_query(spark: SparkSession, given: Options) -> None:
    """Run a predefined query and show the first rows, or write the full result to a new Parquet directory."""
    result_df = QUERIES[given.name](spark, given.data)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv, Options())
    if malformed_settings := [setting for setting in args.conf if "=" not in setting]:
        _parser.error(f"--conf takes KEY=VALUE, got {malformed_settings[0]!r}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result = args.handler(spark, args)
    except (ValueError, FileNotFoundError, ingest.IncompleteFetchError) as error:
        _parser.exit(2, f"starsift: {error}\n")
    if result is not None:
        print(json.dumps(result, default=lambda job_result: job_result.counts))


def _select_options(given: Options, option_names: str) -> dict[str, object]:
    return {
        name: getattr(given, name) for name in option_names.replace("-", "_").split()
    }


def _resolve_run_date(given: Options) -> datetime.date:
    return given.today or datetime.datetime.now(datetime.UTC).date()


def _get_review_tables(given: Options) -> wide_table.ReviewTables:
    return wide_table.ReviewTables(**_select_options(given, _REVIEW_TABLE_OPTIONS))


def _read_products(spark: SparkSession, given: Options) -> DataFrame:
    return open_table(spark, given.products).read(schemas.PRODUCTS)


def _read_countries(spark: SparkSession, given: Options) -> list[Country]:
    return collect_countries(open_table(spark, given.markets).read(schemas.MARKETS))


def _read_messages(spark: SparkSession, given: Options) -> DataFrame:
    return open_table(spark, given.messages).read(schemas.MESSAGES)


def _read_message_stream(spark: SparkSession, given: Options) -> DataFrame:
    return read_feed(spark, given.messages, schemas.MESSAGES)


def _build_stream_config(given: Options) -> StreamRunner:
    return StreamRunner(given.checkpoint, given.interval)


def _build_sentiment_scorer(spark: SparkSession, given: Options) -> SentimentScorer:
    if sum(map(bool, (given.lexicon, given.sentiment_model, given.service))) != 1:
        raise ValueError(
            "give exactly one of --lexicon, --sentiment-model and --service"
        )
    if given.service:
        return ServiceScorer(
            pkgutil.resolve_name(given.service), tasks=given.connections
        )
    if given.sentiment_model:
        return LinearSentimentScorer.load(spark, given.sentiment_model)
    return LexiconScorer(open_table(spark, given.lexicon).read(schemas.LEXICON))


def _build_topic_scorer(spark: SparkSession, given: Options) -> TopicScorer:
    if given.topic_model and given.entailment_model:
        raise ValueError("give at most one of --topic-model and --entailment-model")
    if given.entailment_model:
        return EntailmentScorer(given.entailment_model)
    return (
        LinearTopicScorer.load(spark, given.topic_model)
        if given.topic_model
        else score_word_overlap
    )
