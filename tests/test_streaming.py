"""Test streaming jobs through mid-batch failure, recovery, new input files and restarts with no new input."""

from contextlib import suppress
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs.enrich import enrich_sentiment
from starsift.operators.wide import Country, collect_countries
from starsift.plans import streams_sql
from starsift.plans.scoring import build_lexicon_scorer
from starsift.schemas import (
    KEY_COLUMNS,
    MESSAGES,
    PAGES,
    REVIEWS,
    SENTIMENT_MEASURES,
    TABLES,
)
from starsift.scoring.service import ServiceScorer
from starsift.sources.dataset import KEYED_TABLES, Dataset
from starsift.sources.staging import ERROR
from starsift.sources.table import Table
from starsift.streaming import wide_table
from starsift.streaming.feeds import read_feed, replay_as_stream
from starsift.streaming.ratings import hourly_ratings, low_star_bursts
from starsift.streaming.reviews import enrich_pages, redact_and_tag, upsert_messages
from starsift.streaming.run import StreamRunner
from starsift.streaming.wide_table import join_arrivals
from tests.support import (
    assert_same_rows,
    create_df,
    append_parquet_file,
    make_message,
    page,
    make_record,
    review,
    run_sql,
    fail_before_publishing,
    values,
)


@pytest.fixture
def run(tmp_path):
    return StreamRunner(tmp_path / "checkpoint")


@pytest.fixture
def rough_ride(spark, awkward, tmp_path):
    """Stream the named edge-case tables in two batches, failing the second before each specified publish."""

    def run_with_failures(start_query, table_names, failure_points):
        def run_to_completion():
            start_query(
                *(
                    read_feed(spark, tmp_path / name, TABLES[name])
                    for name in table_names
                )
            ).awaitTermination()

        for batch_index in (0, 1):
            for name in table_names:
                append_parquet_file(
                    tmp_path / name,
                    pq.read_table(awkward / f"{name}.parquet").to_pylist()[
                        batch_index::2
                    ],
                    TABLES[name],
                )
            for failure_point in failure_points if batch_index else ():
                with fail_before_publishing(*failure_point), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    run_to_completion()
            run_to_completion()
        run_to_completion()

    return run_with_failures


def remove_last_checkpoint_commit(run):
    """Delete the latest checkpoint commit to simulate a batch that was written but not committed."""
    commits_dir = run.checkpoint / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    with suppress(FileNotFoundError):
        (commits_dir / f".{last_commit.name}.crc").unlink()


def test_messages_are_upserted_exactly_once(spark, awkward, rough_ride, run):
    table = Table(spark, Dataset(spark, awkward).working_copy("reviews"))
    failure_points = [("staging", 1), ("main", 1)]
    rough_ride(
        lambda stream_df: upsert_messages(stream_df, reviews=table.location, run=run),
        ["review_messages"],
        failure_points,
    )
    assert_same_rows(
        table.read(REVIEWS), run_sql(awkward, streams_sql.STREAM_UPSERT_REVIEWS)
    )
    assert (
        table.quarantine.read().count()
        == run_sql(awkward, "FROM review_messages WHERE id IS NULL").num_rows
    )
    assert table.version().number == 3


def test_pages_are_upserted_and_scored_exactly_once(spark, awkward, rough_ride, run):
    dataset = Dataset(spark, awkward)
    tables = {
        "reviews": dataset.output("reviews"),
        "sentiment": dataset.output("sentiment"),
    }
    scorer = build_lexicon_scorer(dataset)
    failure_points = [("main", 1), ("main", 2)]
    rough_ride(
        lambda stream_df: enrich_pages(stream_df, **tables, scorer=scorer, run=run),
        ["review_pages"],
        failure_points,
    )
    reviews_df, sentiment_df = (
        Table(spark, location).read() for location in tables.values()
    )
    joined_df = reviews_df.join(sentiment_df, KEY_COLUMNS, "full").select(
        "market", "id", "date", "review", *SENTIMENT_MEASURES
    )
    assert_same_rows(joined_df, run_sql(awkward, streams_sql.STREAM_ENRICH))


@pytest.mark.parametrize(("order", "expected_calls"), [((0, 1), 5), ((1, 0), 4)])
def test_only_new_texts_are_sent_to_scorer(spark, tmp_path, run, order, expected_calls):
    call_count = spark.sparkContext.accumulator(0)

    def analyse(text):
        call_count.add(1)
        return 0, len(text)

    tables = {"reviews": tmp_path / "reviews", "sentiment": tmp_path / "sentiment"}
    initial_records = [
        make_record(review_id, review_id)
        for review_id in ("same", "stale", "edited", "blanked")
    ]
    later_records = [
        make_record("same", "same"),
        make_record("stale", "x", "2020"),
        make_record("edited", "xy"),
        make_record("blanked", ""),
    ]
    batches = [page(1, 1, initial_records)], [
        page(2, 1, later_records),
        page(2, 2, status=500),
    ]
    scorer = ServiceScorer(lambda: analyse, calls_per_task=1)
    for index in order:
        stream_df = read_feed(
            spark, append_parquet_file(tmp_path / "pages", batches[index], PAGES), PAGES
        )
        enrich_pages(stream_df, **tables, scorer=scorer, run=run).awaitTermination()
    magnitude_by_id = dict(
        values(Table(spark, tables["sentiment"]).read(), "id", "sentiment_magnitude")
    )
    assert magnitude_by_id == {"same": 4, "stale": 5, "edited": 2, "blanked": None}
    assert call_count.value == expected_calls
    assert values(Table(spark, tables["reviews"]).quarantine.read(), ERROR) == [
        "failed"
    ]
    assert values(Table(spark, tables["sentiment"]).quarantine.read(), "id", ERROR) == [
        ("blanked", "blank_text")
    ]


def test_next_sentiment_run_retries_texts_that_failed_scoring(spark, tmp_path, run):
    def make_scorer(*accepted_texts):
        def analyse(text):
            if text not in accepted_texts:
                raise TimeoutError
            return 0, len(text)

        return ServiceScorer(lambda: analyse, pause_seconds=0)

    tables = {"reviews": tmp_path / "reviews", "sentiment": tmp_path / "sentiment"}
    for fetch_id, records in enumerate(
        [
            [make_record("a", "old")],
            [make_record("a", "edited"), make_record("b", "edited")],
        ]
    ):
        stream_df = read_feed(
            spark,
            append_parquet_file(
                tmp_path / "pages", [page(fetch_id, 1, records)], PAGES
            ),
            PAGES,
        )
        enrich_pages(
            stream_df, **tables, scorer=make_scorer("old"), run=run
        ).awaitTermination()
    scored_df = enrich_sentiment(spark, **tables, scorer=make_scorer("edited")).rows()
    assert values(scored_df, "id", "sentiment_magnitude") == [("a", 6), ("b", 6)]


def test_wide_rows_are_appended_exactly_once(spark, awkward, rough_ride, run, tmp_path):
    options = {
        "countries": collect_countries(Dataset(spark, awkward).read("markets")),
        "output": tmp_path / "wide",
    }
    rough_ride(
        lambda *stream_dfs: join_arrivals(*stream_dfs, **options, run=run),
        KEYED_TABLES,
        [("main", 1), ("arrivals", 1)],
    )
    remove_last_checkpoint_commit(run)
    stream_dfs = (
        read_feed(spark, tmp_path / name, TABLES[name]) for name in KEYED_TABLES
    )
    join_arrivals(*stream_dfs, **options, run=run).awaitTermination()
    assert_same_rows(
        Table(spark, options["output"]).read(), run_sql(awkward, streams_sql.STREAM_OBT)
    )


@pytest.fixture
def deliver(spark, tmp_path, run):
    """Return a function that streams one batch, given IDs for each keyed table, and returns the wide table's IDs."""

    def process_batch(*ids_per_table):
        input_dirs = {name: tmp_path / name for name in KEYED_TABLES}
        for name, review_ids in zip(KEYED_TABLES, ids_per_table, strict=True):
            append_parquet_file(input_dirs[name], map(review, review_ids), TABLES[name])
        stream_dfs = (
            read_feed(spark, input_dir, TABLES[name])
            for name, input_dir in input_dirs.items()
        )
        join_arrivals(
            *stream_dfs,
            countries=[Country("gb", "uk")],
            output=tmp_path / "wide",
            run=run,
        ).awaitTermination()
        return values(Table(spark, tmp_path / "wide").read(), "id")

    return process_batch


def test_large_batch_joins_only_newly_completed_keys_directly_from_arrivals_table(
    deliver,
):
    assert deliver(
        ["a", "b", "c", None], ["a", "b", "b", None], ["a", "b", None], ["a", None]
    ) == ["a"]
    with mock.patch.object(
        wide_table, "join_on_key", wraps=wide_table.join_on_key
    ) as join_spy:
        assert deliver("d", "c", "", "b") == ["a", "b", "b"]
    join_inputs = join_spy.call_args.args
    assert [values(df, "id") for df in join_inputs] == [["b"], ["b", "b"], ["b"], ["b"]]
    assert not any(
        "/partners-" in file for df in join_inputs for file in df.inputFiles()
    )


@pytest.mark.parametrize("ratio", [0, 1_000], ids=["small", "large"])
def test_join_handles_late_duplicates_null_ids_and_hot_keys_at_any_batch_size(
    deliver, monkeypatch, ratio
):
    monkeypatch.setattr(wide_table, "_SMALL_BATCH_RATIO", ratio)
    assert deliver([None], [None], [None], [None]) == []
    assert deliver("a", *["a" + "h" * 40] * 3) == ["a"]
    with mock.patch.object(
        wide_table, "join_on_key", wraps=wide_table.join_on_key
    ) as join_spy:
        assert deliver("ah", "a", "", "") == ["a"] * 4 + ["h"] * 40**3
    assert values(join_spy.call_args.kwargs["hot_keys"].shares, "_shares") == [
        [1, 2, 2, 2]
    ]


def test_join_reads_arrivals_not_partitioned_by_source(spark, deliver, tmp_path):
    reviews_df = create_df(spark, [review("a"), review("b")], REVIEWS)
    arrivals_df = reviews_df.selectExpr(
        "*", "'reviews' AS source", "pmod(hash(id), 2) AS bucket"
    )
    Table(spark, tmp_path / "wide").side_table("arrivals").append(
        arrivals_df, partition_by=["market", "bucket"]
    )
    assert deliver("c", "ac", "abc", "abc") == ["a", "c"]


@pytest.mark.parametrize(
    ("flow", "stops", "expected"),
    [
        (redact_and_tag, [], streams_sql.STREAM_REDACT_CLASSIFY),
        (hourly_ratings, [("main", 1)], streams_sql.STREAM_HOURLY_RATINGS),
        (
            low_star_bursts,
            [("messages", 1), ("main", 1)],
            streams_sql.STREAM_LOW_STAR_BURSTS,
        ),
    ],
    ids=["tags", "hours", "bursts"],
)
def test_messages_are_processed_exactly_once(
    spark, awkward, rough_ride, run, tmp_path, flow, stops, expected
):
    output = tmp_path / "output"
    rough_ride(
        lambda stream_df: flow(stream_df, output=output, run=run),
        ["review_messages"],
        stops,
    )
    remove_last_checkpoint_commit(run)
    flow(
        read_feed(spark, tmp_path / "review_messages", MESSAGES), output=output, run=run
    ).awaitTermination()
    assert_same_rows(Table(spark, output).read(), run_sql(awkward, expected))


def test_late_message_merges_two_bursts(spark, tmp_path, run):
    def ingest_and_get_burst_sizes(*minutes):
        input_path = append_parquet_file(
            tmp_path / "feed",
            [make_message(minute, minute, "a", stars=1) for minute in minutes],
            MESSAGES,
        )
        low_star_bursts(
            read_feed(spark, input_path, MESSAGES), output=tmp_path / "bursts", run=run
        ).awaitTermination()
        return [
            size
            for _, size in values(
                Table(spark, tmp_path / "bursts").read(), "first_at", "messages"
            )
        ]

    assert ingest_and_get_burst_sizes(0, 100, 130, 190, 221) == [1, 2, 1, 1]
    assert ingest_and_get_burst_sizes(160) == [1, 4, 1]


def test_redelivered_messages_are_deduplicated_before_shuffle(spark, tmp_path, run):
    stream_df = read_feed(
        spark,
        append_parquet_file(
            tmp_path / "feed", [make_message(1, 0, "a")] * 5_000, MESSAGES
        ),
        MESSAGES,
    )
    query = redact_and_tag(stream_df, output=tmp_path / "tagged", run=run)
    query.awaitTermination()
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    assert Table(spark, tmp_path / "tagged").read().count() == 1


def test_read_feed_rejects_versioned_table(spark, awkward):
    with pytest.raises(ValueError, match="versioned"):
        read_feed(spark, Dataset(spark, awkward).working_copy("reviews"), REVIEWS)


def test_replay_streams_all_rows_across_multiple_batches(spark, awkward, tmp_path, run):
    dataset, batch_sizes = Dataset(spark, awkward), []
    stream_df = replay_as_stream(
        spark, dataset.location("reviews"), REVIEWS, str(tmp_path / "feed"), batches=4
    )
    run.each_batch(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) == 4 and sum(batch_sizes) == dataset.read("reviews").count()
