import json
from unittest import mock

import pytest

from starsift.cli import main
from starsift.plans.catalog import get_expected_sql
from starsift.schemas import PAGES
from starsift.sources.dataset import Dataset
from starsift.sources.table import Table
from tests.support import (
    assert_same_rows,
    create_df,
    page,
    make_record,
    run_sql,
    values,
)


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.fixture
def call(capsys):
    """Provide a helper that runs a CLI command with keyword arguments as options and returns its stdout."""

    def run_command(command, **options):
        main(
            [
                command,
                *(
                    arg
                    for name, value in options.items()
                    for arg in (f"--{name.replace('_', '-')}", value)
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_daily_command_publishes_wide_table_and_prints_job_counts(spark, data, call):
    stdout = call(
        "daily",
        pages=data.location("review_pages"),
        reviews=data.working_copy("reviews"),
        **{
            name: data.working_copy(f"review_{name}")
            for name in ("sentiment", "needs", "complaints")
        },
        products=data.location("tracked_products"),
        markets=data.location("markets"),
        lexicon=data.location("sentiment_lexicon"),
        output=data.output("wide"),
        today="2025-01-19",
    )
    expected = run_sql(data.folder, get_expected_sql("daily_refresh"))
    assert_same_rows(Table(spark, data.output("wide")).read(), expected)
    assert list(json.loads(stdout)) == [
        "ingest",
        "sentiment",
        "complaints",
        "needs",
        "wide_table",
    ]
    assert (
        json.loads(call("status", table=data.output("wide")))["rows_written"]
        == expected.num_rows
    )


def test_topics_command_scores_with_trained_model(spark, data, call):
    tables = {
        "reviews": data.location("reviews"),
        "scores": data.working_copy("review_complaints"),
    }
    assert "area_under_curve" in call(
        "learn-topics",
        **tables,
        held_out_from="2024-12-16",
        output=data.output("model"),
    )
    counts = json.loads(
        call(
            "topics",
            **tables,
            topics="login",
            topic_model=data.output("model"),
            day="2025-01-12",
        )
    )
    scores = values(Table(spark, tables["scores"]).staging.read(), "login")
    assert len(scores) == counts["rows_staged"] > 0
    assert all(0 < score < 1 and score != 0.5 for score in scores)


def test_stream_pages_command_processes_appended_fetches(spark, data, call):
    options = {
        name: data.output(name)
        for name in ("pages", "reviews", "sentiment", "checkpoint")
    }
    for fetch_id in (1, 2):
        Table(spark, options["pages"]).append(
            create_df(
                spark, [page(fetch_id, 1, [make_record(str(fetch_id), "good")])], PAGES
            )
        )
        call("stream-pages", **options, lexicon=data.location("sentiment_lexicon"))
    assert values(
        Table(spark, options["sentiment"]).read(), "id", "sentiment_score"
    ) == [("1", 0.5), ("2", 0.5)]


def test_query_command_writes_result_to_output_path(spark, data, call):
    call("query", name="rating_rollup", data=data.folder, output=data.output("result"))
    assert_same_rows(
        spark.read.parquet(data.output("result")),
        run_sql(data.folder, get_expected_sql("rating_rollup")),
    )


@pytest.mark.parametrize(
    ("command", "options", "job"),
    [
        ("fetch", "url pages reviews products", "fetch.fetch_pages"),
        ("ingest", "pages reviews products", "ingest.ingest_reviews"),
        ("catch-up", "pages reviews products run", "ingest.catch_up"),
        ("check-pages", "pages output", "ingest.quarantine_faults"),
        ("sentiment", "reviews sentiment service", "enrich.enrich_sentiment"),
        (
            "rescore",
            "reviews messages sentiment sentiment_model",
            "enrich.rescore_edited",
        ),
        (
            "wide-table",
            "reviews sentiment needs complaints markets output",
            "wide_table.build_wide_table",
        ),
        (
            "wide-table",
            "reviews sentiment needs complaints markets output messages",
            "wide_table.refresh_wide_table",
        ),
        ("merge-reviews", "reviews messages", "upsert.upsert_reviews"),
        ("merge-sentiment", "sentiment batch", "upsert.upsert_sentiment"),
        ("merge-topics", "scores batch", "upsert.upsert_topics"),
        ("redact", "reviews output", "maintenance.redact_reviews"),
        ("redact", "reviews", "maintenance.redact_named_table"),
        (
            "erase",
            "reviews sentiment needs complaints wide markets messages",
            "erase.erase_deleted",
        ),
        ("export", "reviews output", "maintenance.export_by_week"),
        ("compact", "table", "maintenance.compact"),
        ("learn-lexicon", "reviews output", "lexicon.learn_lexicon"),
        (
            "learn-sentiment",
            "reviews sentiment held_out_from output",
            "text_models.train_sentiment_model",
        ),
        (
            "stream-reviews",
            "messages reviews checkpoint",
            "review_streams.upsert_messages",
        ),
        ("stream-tags", "messages output checkpoint", "review_streams.redact_and_tag"),
        ("stream-hours", "messages output checkpoint", "rating_streams.hourly_ratings"),
        (
            "stream-bursts",
            "messages output checkpoint",
            "rating_streams.low_star_bursts",
        ),
        (
            "stream-wide-table",
            "reviews sentiment needs complaints markets output checkpoint",
            "join_arrivals",
        ),
    ],
)
def test_command_calls_job_with_arguments_matching_its_signature(
    data, call, command, options, job
):
    overrides = {
        "markets": data.location("markets"),
        "held_out_from": "2024-12-16",
        "service": "json:JSONDecoder",
    }
    with mock.patch(f"starsift.cli.{job}", autospec=True) as mock_job:
        mock_job.return_value.counts = {}
        call(
            command,
            **{
                name: overrides.get(name, data.location("reviews"))
                for name in options.split()
            },
        )
    mock_job.assert_called_once()


@pytest.mark.parametrize(
    ("command", "options", "complaint"),
    [
        ("ingest", {"reviews": "x"}, "required: --pages, --products"),
        ("sentiment", {"reviews": "x", "sentiment": "y"}, "exactly one of"),
        (
            "topics",
            {"reviews": "x", "scores": "y", "topics": "login", "day": "today"},
            "--day",
        ),
        ("dedup", {"reviews": "no/such/table"}, "there is no main table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, call, capsys, command, options, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        call(command, **options)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
