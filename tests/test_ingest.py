import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starsift.jobs.ingest import (
    IncompleteFetchError,
    catch_up,
    ingest_reviews,
    quarantine_faults,
)
from starsift.operators.marks import plan_load
from starsift.schemas import PAGES, PRODUCTS, REVIEWS
from starsift.session import cached
from starsift.sources.staging import ERROR, RECORD_COLUMN
from starsift.sources.table import Table
from tests.support import (
    Stopped,
    create_df,
    append_parquet_file,
    page,
    make_record,
    review,
    fail_before_publishing,
    values,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def load(spark, tmp_path):
    """Return a factory that writes existing reviews and raw pages, then returns the ingest parameters."""

    def build_params(existing_reviews: list[dict] | None, pages: list[dict]) -> dict:
        return {
            "reviews": (
                str(tmp_path / "reviews")
                if existing_reviews is None
                else append_parquet_file(
                    tmp_path / "reviews", existing_reviews, REVIEWS
                )
            ),
            "pages": append_parquet_file(tmp_path / "pages", pages, PAGES),
            "products": create_df(spark, [{"market": "gb", "product_id": 1}], PRODUCTS),
        }

    return build_params


def test_load_mode_and_start_day_depend_on_watermark(spark):
    existing = [
        review("a", date="2024-03-01T00:10:00"),
        review("b", date="2024-01-01 10:00:00", market="ch"),
    ]
    products = create_df(
        spark,
        [{"market": market, "product_id": 1} for market in ("gb", "ch", "nz")],
        PRODUCTS,
    )
    assert values(
        plan_load(create_df(spark, existing, REVIEWS), products, "2024-06-10"),
        "market",
        "mode",
        "start_day",
    ) == [
        ("ch", "fallback", datetime.date(2024, 6, 9)),
        ("gb", "incremental", datetime.date(2024, 2, 29)),
        ("nz", "full", None),
    ]


@pytest.mark.parametrize("missing", ["reviews", "pages", "products", "today"])
def test_ingest_rejects_missing_parameters(spark, load, missing):
    with pytest.raises(ValueError, match=missing):
        ingest_reviews(spark, **load([], []) | {"today": "2025-01-13", missing: None})


def test_ingest_stages_merges_quarantines_and_reports_metrics(spark, load):
    first = [
        make_record("a", "stale"),
        make_record("early", date="2025-01-08T23:59:59"),
        make_record(None, "nameless"),
    ]
    second = [make_record("a", "edited"), make_record("b", date="2025-01-09T00:00:00")]
    pages = [
        page(1, 1, first),
        page(1, 2, second),
        page(1, 3, status=502),
        page(1, 4, [make_record("after the fault")]),
    ]
    params = load(
        [review("a")], [*pages, page(2, 1, [make_record("untracked")], product_id=2)]
    )
    for _ in range(2):
        result = ingest_reviews(spark, **params, today="2025-01-13")
        assert values(result.rows(), "id", "review") == [("a", "edited"), ("b", "fine")]
    table = result.table
    assert values(table.staging.read(), "id") == ["a", "b"]
    assert values(table.quarantine.read(), ERROR) == ["failed", "null_id"]
    assert any(
        "nameless" in rejected
        for rejected in values(table.quarantine.read(), RECORD_COLUMN)
    )
    assert values(
        table.side_table("fetches").read(), "stop_reason", "pages_skipped"
    ) == [("failed", 1)]
    expected_counts = {
        "pages_read": 2,
        "records_read": 5,
        "fetches_broken": 1,
        "bad_pages": 1,
        "records_without_id": 1,
    }
    assert result.counts.items() >= expected_counts.items()


def test_duplicate_page_is_quarantined_and_counted_once(spark, load):
    pages = [page(1, 1, [make_record(None)]), page(1, 2, status=500)]
    result = ingest_reviews(spark, **load([], pages * 2), today="2025-01-13")
    assert values(result.table.quarantine.read(), ERROR) == ["failed", "null_id"]
    assert (
        result.counts.items()
        >= {"pages_read": 1, "bad_pages": 1, "records_without_id": 1}.items()
    )


def test_empty_batch_rewrites_no_files(spark, load):
    params = load([review("a")], [page(1, 1)])
    files_before = Table(spark, params["reviews"]).read().inputFiles()
    assert (
        ingest_reviews(spark, **params, today="2025-01-13").rows().inputFiles()
        == files_before
    )


def test_strict_mode_rejects_incomplete_fetch(spark, load):
    params = load([review("a")], [page(1, 1, [make_record("b")])])
    with pytest.raises(IncompleteFetchError):
        ingest_reviews(spark, **params, today="2025-01-13", strict=True)
    assert values(Table(spark, params["reviews"]).read(), "id") == ["a"]


def test_new_product_is_backfilled_only_with_per_product_watermark(spark, load):
    params = load(
        [review("a", product_id=2)],
        [page(1, 1, [make_record("old", date="2020-01-01T00:00:00")])],
    )
    assert values(ingest_reviews(spark, **params, today="2025-01-13").rows(), "id") == [
        "a"
    ]
    per_product_result = ingest_reviews(
        spark, **params, today="2025-01-13", per_product=True
    )
    assert values(per_product_result.rows(), "id") == ["a", "old"]


def test_fetched_since_skips_earlier_fetches(spark, load):
    params = load(
        None,
        [
            page(1, 1, [make_record("monday")], MINUTES_PER_DAY - 1),
            page(2, 1, [make_record("tuesday")], MINUTES_PER_DAY),
        ],
    )
    result = ingest_reviews(
        spark, **params, today="2025-01-14", fetched_since="2025-01-14"
    )
    assert values(result.rows(), "id") == ["tuesday"]


def test_fetch_spanning_midnight_is_fully_ingested(spark, load):
    params = load(
        None,
        [
            page(1, 1, [make_record("monday")], MINUTES_PER_DAY - 1),
            page(1, 2, [make_record("tuesday")], MINUTES_PER_DAY + 1),
        ],
    )
    result = ingest_reviews(
        spark, **params, today="2025-01-14", fetched_since="2025-01-14"
    )
    assert values(result.rows(), "id") == ["monday", "tuesday"]


def test_review_text_before_start_day_is_not_cached(spark, load):
    old_record = make_record("old", "long ago", "2020-01-01T00:00:00")
    with mock.patch("starsift.jobs.ingest.cached", wraps=cached) as cached_spy:
        ingest_reviews(
            spark,
            **load(
                [review("a")], [page(1, 1, [old_record, make_record("b"), old_record])]
            ),
            today="2025-01-13"
        )
    assert values(cached_spy.call_args.args[0], "id", "review") == [
        ("b", "fine"),
        ("old", None),
    ]


def test_ingest_with_redaction_writes_no_pii(spark, load, tmp_path):
    # The email address and truncated body are dummy values.
    text = "ask someone@example.com"
    pages = [
        page(1, 1, [make_record("a", text, title=text), make_record(None, text)]),
        page(1, 2, body='{"x": "' + text),
    ]
    result = ingest_reviews(spark, **load(None, pages), today="2025-01-13", redact=True)
    assert values(result.rows(), "title", "review") == [("ask [EMAIL]", "ask [EMAIL]")]
    assert (result.counts["bad_pages"], result.counts["records_without_id"]) == (1, 1)
    file_contents = [
        pq.ParquetFile(path).read().to_pylist()
        for path in (tmp_path / "reviews").rglob("*.parquet")
    ]
    assert "[EMAIL]" in str(file_contents) and "example.com" not in str(file_contents)


@pytest.mark.parametrize("stop_at", ["starts", "quarantine", "main"])
def test_catch_up_resumes_from_first_incomplete_day(spark, load, stop_at):
    monday = [make_record("a", "monday", "2025-01-13T10:00:00"), make_record(None)]
    tuesday = [
        make_record("a", "tuesday", "2025-01-12T00:00:00"),
        make_record("too late", date="2025-01-11T00:00:00"),
    ]
    params = load(
        [review("stored")], [page(1, 1, monday), page(2, 1, tuesday, MINUTES_PER_DAY)]
    )
    with fail_before_publishing(stop_at, number=2), pytest.raises(Stopped):
        catch_up(spark, **params)
    result = catch_up(spark, **params)
    assert values(result.rows(), "id", "review") == [
        ("a", "tuesday"),
        ("stored", "fine"),
    ]
    assert (result.version.number, result.counts["records_read"]) == (2, 2)
    assert [
        day.day for day in values(result.table.side_table("starts").read(), "start_day")
    ] == [9, 12]
    assert values(result.table.quarantine.read(), ERROR) == ["null_id"]


def test_quarantined_rows_include_raw_payload(spark, tmp_path):
    pages_path = append_parquet_file(
        tmp_path / "pages",
        [page(1, 1, [make_record("a", stars=6)]), page(1, 2, body="<html>")],
        PAGES,
    )
    raw_by_reason = dict(
        values(
            quarantine_faults(
                spark, pages=pages_path, output=tmp_path / "faults"
            ).rows(),
            "reason",
            "raw",
        )
    )
    assert raw_by_reason.keys() == {"invalid_stars", "malformed"}
    assert (
        raw_by_reason["malformed"] == "<html>"
        and '"stars":6' in raw_by_reason["invalid_stars"]
    )
