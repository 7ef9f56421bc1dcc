import pytest
from pyspark import TaskContext

from starsift.jobs.enrich import enrich_sentiment, enrich_topics, rescore_edited
from starsift.operators.filters import filter_iso_week
from starsift.schemas import LEXICON, MESSAGES, REVIEWS, SENTIMENT, build_score_schema
from starsift.scoring.lexicon import LexiconScorer
from starsift.scoring.overlap import score_word_overlap
from starsift.scoring.service import ServiceScorer
from starsift.sources.staging import ERROR
from starsift.sources.table import Table
from tests.support import (
    inject_task_failure,
    create_df,
    append_parquet_file,
    make_message,
    review,
    scores,
    values,
)


def test_pending_reviews_are_scored_once_and_rejected_rows_remain_pending(
    spark, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)

    def make_scorer(rejected_text):
        def analyse(text):
            call_count.add(1)
            if text == rejected_text:
                raise ValueError("unsupported")
            return 0.5, len(text)

        return ServiceScorer(lambda: analyse, calls_per_task=1)

    review_rows = [
        review("done"),
        review("new", "older", "2024"),
        review("new", "new"),
        review("new", " ", "2026"),
    ]
    review_rows += [review("hard", "hard"), review("blank", ""), review(None)]
    tables = {
        "reviews": append_parquet_file(tmp_path / "reviews", review_rows, REVIEWS),
        "sentiment": append_parquet_file(
            tmp_path / "sentiment", [scores("done"), scores("new", "de")], SENTIMENT
        ),
    }
    first_result = enrich_sentiment(
        spark, **tables, scorer=make_scorer(rejected_text="hard")
    )
    assert values(first_result.table.staging.read(), "id", "sentiment_magnitude") == [
        ("new", 3.0)
    ]
    assert values(first_result.table.quarantine.read(), "id", ERROR) == [
        (None, "null_id"),
        ("blank", "blank_text"),
        ("hard", "ValueError: unsupported"),
        ("new", "blank_text"),
    ]
    assert call_count.value == 2
    for _ in range(2):
        rerun_result = enrich_sentiment(
            spark, **tables, scorer=make_scorer(rejected_text=None)
        )
        assert values(rerun_result.rows(), "id") == ["done", "hard", "new", "new"]
        assert call_count.value == 3


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def connect():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the machine is going down")
        return lambda text: (0, 0)

    reviews_path = append_parquet_file(
        tmp_path / "reviews", [review(f"{i:02d}") for i in range(40)], REVIEWS
    )
    scorer = ServiceScorer(connect, tasks=3)
    result = enrich_sentiment(
        spark, reviews=reviews_path, sentiment=tmp_path / "sentiment", scorer=scorer
    )
    assert values(result.rows(), "id") == [f"{i:02d}" for i in range(40)]
    assert result.counts == {"rows_staged": 40, "rows_rejected": 0}


def test_scorer_failure_leaves_table_readable(spark, tmp_path):
    reviews_path = append_parquet_file(tmp_path / "reviews", [review("a")], REVIEWS)
    scores_path = append_parquet_file(
        tmp_path / "scores", [scores("a", login=0.5)], build_score_schema(["login"])
    )

    def failing_scorer(df, topics):
        return inject_task_failure(score_word_overlap(df, topics))

    with pytest.raises(Exception, match="the disk is gone"):
        enrich_topics(
            spark,
            reviews=reviews_path,
            scores=scores_path,
            topics=["login"],
            scorer=failing_scorer,
        )
    assert values(Table(spark, scores_path).read(), "login") == [0.5]


def test_missing_reviews_path_or_required_arguments_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        enrich_sentiment(
            spark,
            reviews=tmp_path / "typo",
            sentiment=tmp_path / "sentiment",
            scorer=lambda df: df,
        )
    with pytest.raises(ValueError, match="sentiment, scorer"):
        enrich_sentiment(spark, reviews=tmp_path, sentiment="", scorer=None)


@pytest.mark.parametrize(
    "wrong",
    [
        {"iso_week": 0},
        {"iso_week": 54},
        {"iso_year": 2025},
        {"day": "12.01.2025"},
        {"topics": ["a b", "A-B"]},
    ],
)
def test_rejects_invalid_date_filter_or_topics_before_writing(spark, tmp_path, wrong):
    parameters = {
        "reviews": append_parquet_file(tmp_path / "reviews", [review("a")], REVIEWS),
        "topics": ["login"],
    } | wrong
    with pytest.raises(ValueError):
        enrich_topics(
            spark, scores=tmp_path / "scores", scorer=score_word_overlap, **parameters
        )
    assert not (tmp_path / "scores").exists()


def test_iso_week_filter_matches_all_years_unless_year_is_given(spark):
    days = ["2024-01-01", "2024-12-29", "2024-12-30"]
    reviews_df = create_df(
        spark, [review(day, date=f"{day}T00:00:00") for day in days], REVIEWS
    )
    assert values(filter_iso_week(reviews_df, 1), "id") == ["2024-01-01", "2024-12-30"]
    assert values(filter_iso_week(reviews_df, 1, 2025), "id") == ["2024-12-30"]
    assert values(filter_iso_week(reviews_df, 53, 2024), "id") == []


def test_topic_names_can_match_internal_columns_and_rerun_is_idempotent(
    spark, tmp_path
):
    reviews_path = append_parquet_file(
        tmp_path / "reviews", [review("a", "an error with the date")], REVIEWS
    )
    topics = ["error", "date", "review", "scores", "problem", "batch", "stored"]
    for _ in range(2):
        result = enrich_topics(
            spark,
            reviews=reviews_path,
            scores=tmp_path / "scores",
            topics=topics,
            scorer=score_word_overlap,
        )
        assert values(result.rows(), *topics) == [(1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_rescores_only_edited_reviews(spark, tmp_path):
    messages = [
        make_message(1, 0, "edited", "good"),
        make_message(2, 0, "same"),
        make_message(3, 0, "unscored", "good"),
    ]
    result = rescore_edited(
        spark,
        reviews=append_parquet_file(
            tmp_path / "reviews", map(review, ["edited", "same", "unscored"]), REVIEWS
        ),
        messages=append_parquet_file(tmp_path / "messages", messages, MESSAGES),
        sentiment=append_parquet_file(
            tmp_path / "scores",
            [scores(id, sentiment_score=-1) for id in ("edited", "same")],
            SENTIMENT,
        ),
        scorer=LexiconScorer(
            create_df(spark, [{"word": "good", "weight": 0.5}], LEXICON)
        ),
    )
    assert values(result.rows(), "id", "sentiment_score") == [
        ("edited", 0.5),
        ("same", -1.0),
    ]
