import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.jobs.upsert import upsert_reviews, upsert_sentiment, upsert_topics
from starsift.operators.merge import MergeSpec, upsert
from starsift.operators.topics import MAX_LABEL_COLUMNS, collect_label_columns
from starsift.schemas import (
    LABEL_SCORES,
    MESSAGES,
    REVIEWS,
    SENTIMENT,
    build_score_schema,
)
from starsift.sources.staging import ERROR, RECORD_COLUMN
from starsift.sources.table import Table
from starsift.streaming.feeds import read_feed
from starsift.streaming.reviews import upsert_messages
from starsift.streaming.run import StreamRunner
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    append_parquet_file,
    make_message,
    review,
    scores,
    values,
)

KEYS = st.tuples(st.sampled_from(["gb", "de"]), st.sampled_from([None, "a", "b", "c"]))
VALUES = st.sampled_from([None, 0.0, 1.0])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    stored=st.lists(st.tuples(KEYS, VALUES, VALUES)),
    batch=st.dictionaries(KEYS, VALUES),
)
def test_upsert_matches_row_by_row_merge(spark, stored, batch):
    def has_match(key, other_keys):
        return key[1] is not None and key in other_keys

    expected = [
        (key, x, batch[key] if has_match(key, batch) else y) for key, x, y in stored
    ]
    expected += [
        (key, None, y)
        for key, y in batch.items()
        if not has_match(key, [row[0] for row in stored])
    ]
    merged_df = upsert(
        create_df(
            spark,
            [scores(id, market, x=x, y=y) for (market, id), x, y in stored],
            build_score_schema("xy"),
        ),
        create_df(
            spark,
            [scores(id, market, y=y) for (market, id), y in batch.items()],
            build_score_schema("y"),
        ),
    )
    expected_rows = [scores(id, market, x=x, y=y) for (market, id), x, y in expected]
    assert_same_rows(
        merged_df, create_arrow_table(expected_rows, build_score_schema("xy"))
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("most_match", [False, True])
def test_both_merge_strategies_handle_null_keys_duplicates_and_empty_inputs(
    spark, most_match, null_safe
):
    def to_df(rows):
        return create_df(
            spark,
            [scores(id, market, x=x) for market, id, x in rows],
            build_score_schema("x"),
        )

    def merge(existing, batch):
        return MergeSpec(null_safe=null_safe).apply(
            to_df(existing), to_df(batch), most_match=most_match
        )

    null_key_rows = [("gb", None, 0.0), ("gb", None, 0.0), (None, "a", 0.0)]
    existing = [("gb", "a", 0.0), ("gb", "a", 0.5), ("de", "a", 0.0), *null_key_rows]
    batch = [
        ("gb", "a", None),
        ("gb", "", 1.0),
        ("gb", None, 1.0),
        (None, "a", 1.0),
        (None, None, 1.0),
    ]
    remaining_rows = [
        ("gb", "a", None),
        ("de", "a", 0.0),
        *([("gb", None, 1.0)] if null_safe else null_key_rows),
    ]
    assert_same_rows(merge(existing, batch), to_df(batch + remaining_rows))
    assert_same_rows(merge([], batch), to_df(batch))
    assert_same_rows(merge(existing, []), to_df(existing))


def test_upsert_rejects_batch_with_duplicate_keys(spark):
    duplicates_df = create_df(spark, [review("a"), review("a")], REVIEWS)
    with pytest.raises(ValueError, match="repeats"):
        upsert(duplicates_df, duplicates_df)


def test_newer_by_ignores_stale_updates(spark):
    existing = [
        review("a", "stored", "2"),
        review("b", "stored", None),
        review("c", "stored", "1"),
    ]
    batch = [review("a", "new", "1"), review("b", "new", "1"), review("c", "new", None)]
    merged_df = MergeSpec(newer_by=["date"]).apply(
        create_df(spark, existing, REVIEWS), create_df(spark, batch, REVIEWS)
    )
    assert values(merged_df, "id", "review") == [
        ("a", "stored"),
        ("b", "new"),
        ("c", "stored"),
    ]


def test_message_upsert_stages_quarantines_and_is_idempotent(
    spark, tmp_path, nothing_is_small
):
    table_path = append_parquet_file(
        tmp_path, [review("a", title="old"), review("a"), review(None)], REVIEWS
    )
    append_parquet_file(tmp_path, [review("far away")], REVIEWS)
    messages = [
        make_message(2, 0, "a", "first"),
        make_message(1, 5, "a", "last", date="2020"),
        make_message(3, 0, None, "lost"),
    ]
    for _ in range(2):
        result = upsert_reviews(
            spark, reviews=table_path, messages=create_df(spark, messages, MESSAGES)
        )
        assert values(result.rows(), "id", "review", "title") == [
            (None, "fine", None),
            ("a", "last", None),
            ("a", "last", None),
            ("far away", "fine", None),
        ]
    assert values(result.table.staging.read(), "review") == ["last"]
    ((error, rejected),) = values(result.table.quarantine.read(), ERROR, RECORD_COLUMN)
    assert error == "null_id" and "lost" in rejected


@pytest.mark.parametrize("as_stream", [False, True])
def test_merge_rewrites_only_month_partitions_with_matching_keys(
    spark, tmp_path, as_stream
):
    def merge(*messages):
        if as_stream:
            stream_df = read_feed(
                spark,
                append_parquet_file(tmp_path / "feed", messages, MESSAGES),
                MESSAGES,
            )
            upsert_messages(
                stream_df,
                reviews=tmp_path / "reviews",
                run=StreamRunner(tmp_path / "checkpoint"),
            ).awaitTermination()
        else:
            upsert_reviews(
                spark,
                reviews=tmp_path / "reviews",
                messages=create_df(spark, messages, MESSAGES),
            )
        return Table(spark, tmp_path / "reviews").read()

    before_df = merge(
        *(
            make_message(month, 0, str(month), date=f"2024-{month:02d}-01T00:00:00")
            for month in range(1, 13)
        )
    )
    after_df = merge(
        make_message(20, 1, "12", "edited and moved to January"),
        make_message(21, 1, "new", date="2024-03-02"),
    )
    (replaced_file,) = set(before_df.inputFiles()) - set(after_df.inputFiles())
    assert "2024-12" in replaced_file
    assert after_df.count() == 13 and values(after_df.filter("id = '12'"), "date") == [
        "2025-01-10T12:00:00"
    ]


def test_ambiguous_sentiment_is_quarantined(spark, tmp_path):
    batch_rows = [
        ("same", 1.0),
        ("same", 1.0),
        ("torn", 1.0),
        ("torn", None),
        (None, 1.0),
    ]
    batch_df = create_df(
        spark,
        [scores(id, sentiment_score=score) for id, score in batch_rows],
        SENTIMENT,
    )
    table_path = append_parquet_file(
        tmp_path, [scores("torn", sentiment_score=0.5)], SENTIMENT
    )
    result = upsert_sentiment(spark, sentiment=table_path, batch=batch_df)
    assert values(result.rows(), "id", "sentiment_score") == [
        ("same", 1.0),
        ("torn", 0.5),
    ]
    assert values(result.table.quarantine.read(), ERROR) == [
        "ambiguous_key",
        "ambiguous_key",
        "null_id",
    ]


def test_topic_upsert_updates_only_columns_for_batch_labels(spark, tmp_path):
    table_path = append_parquet_file(
        tmp_path,
        [scores("x", a=0.1, b=0.2), scores("y", a=0.3, b=0.4)],
        build_score_schema("ab"),
    )
    batch_rows = [
        ("x", "Error!", 0.9),
        ("z", "B", 0.8),
        ("z", "???", 0.1),
        (None, "unseen", 0.1),
    ]
    batch_df = create_df(
        spark,
        [scores(id, label=label, score=score) for id, label, score in batch_rows],
        LABEL_SCORES,
    )
    for _ in range(2):
        result = upsert_topics(spark, scores=table_path, batch=batch_df)
        assert result.rows().columns == ["market", "id", "a", "b", "error"]
        merged_rows = values(result.rows().drop("market"))
        assert merged_rows == [
            ("x", 0.1, None, 0.9),
            ("y", 0.3, 0.4, None),
            ("z", None, 0.8, None),
        ]
    assert values(result.table.quarantine.read(), ERROR) == [
        "null_id",
        "unusable_label",
    ]


def test_rejects_batch_with_too_many_labels(spark):
    with pytest.raises(ValueError, match="topic columns"):
        collect_label_columns(
            spark.range(MAX_LABEL_COLUMNS + 1).selectExpr("string(id) AS label")
        )
