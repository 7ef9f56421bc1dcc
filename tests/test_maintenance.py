from starsift.jobs.maintenance import (
    compact,
    deduplicate_reviews,
    export_by_week,
    read_week,
)
from starsift.schemas import REVIEWS
from starsift.sources.staging import ERROR
from starsift.sources.table import IdempotencyKey, Table
from tests.support import create_df, append_parquet_file, review, values


def test_deduplication_preserves_whole_rows_and_table_schema(spark, tmp_path):
    existing = [
        review("a", "z", "1"),
        review("a", "x", "2", title="t"),
        review("a", "y", "2"),
        review(None),
    ]
    result = deduplicate_reviews(
        spark, reviews=append_parquet_file(tmp_path, existing, REVIEWS)
    )
    assert result.rows().schema == REVIEWS
    assert values(result.rows(), "review", "title") == [("x", "t")]
    assert values(result.table.quarantine.read(), ERROR) == ["null_id"]


def test_export_preserves_undated_rows_and_is_idempotent(spark, tmp_path):
    existing = [
        review("a", date="2024-12-30T00:00:00"),
        review("b", date="2024-01-01T00:00:00"),
        review("c", date="?"),
    ]
    paths = {
        "reviews": append_parquet_file(tmp_path / "reviews", existing, REVIEWS),
        "output": tmp_path / "export",
    }
    for _ in range(2):
        exported_df = export_by_week(spark, **paths).rows()
        assert values(exported_df, "id", "iso_year") == [
            ("a", 2025),
            ("b", 2024),
            ("c", None),
        ]
    week_df = read_week(spark, paths["output"], 2025, 1)
    assert values(week_df, "id") == ["a"] and len(week_df.inputFiles()) == 1
    empty_week_df = read_week(spark, paths["output"], 2025, 30)
    assert empty_week_df.schema == week_df.schema and empty_week_df.count() == 0


def test_compaction_preserves_rows_partitions_and_idempotency_keys(spark, tmp_path):
    table = Table(spark, tmp_path)
    for review_id in "abc":
        table.append(
            create_df(spark, [review(review_id)], REVIEWS),
            partition_by=["market"],
            step=IdempotencyKey("stream", review_id),
        )
    compacted_df = compact(spark, location=tmp_path).rows()
    (compacted_file,) = compacted_df.inputFiles()
    assert "market=gb" in compacted_file
    assert values(compacted_df, "id") == ["a", "b", "c"]
    assert table.version().has_done(IdempotencyKey("stream", "c"))
