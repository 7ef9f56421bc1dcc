"""Tests for reading and publishing catalog tables by name. The email addresses are synthetic."""

import uuid

import pytest

from starsift.jobs.enrich import enrich_topics
from starsift.jobs.maintenance import redact_named_table, redact_reviews
from starsift.jobs.upsert import upsert_reviews
from starsift.schemas import MESSAGES, REVIEWS
from starsift.scoring.overlap import score_word_overlap
from starsift.session import temporary_config
from starsift.sources.catalog import create_database, open_table
from starsift.sources.table import IdempotencyKey
from tests.support import (
    inject_task_failure,
    create_df,
    append_parquet_file,
    make_message,
    review,
    values,
)


@pytest.fixture
def name(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    create_database(spark, database, str(tmp_path / "a database"))
    return f"{database}.reviews"


def test_replace_overwrites_rows_and_schema_atomically(spark, name):
    table = open_table(spark, f"table:{name}")
    table.replace(spark.range(3))
    for ids in ("ab", "c"):
        table.replace(create_df(spark, map(review, ids), REVIEWS))
    with pytest.raises(Exception, match="the disk is gone"):
        table.replace(inject_task_failure(spark.range(3)))
    assert spark.table(name).schema == REVIEWS and values(
        spark.sql(f"FROM {name}"), "id"
    ) == ["c"]


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, name, chosen, codec
):
    with temporary_config(spark, chosen):
        open_table(spark, f"table:{name}").replace(spark.range(3))
    assert {file.split(".")[-2] for file in spark.table(name).inputFiles()} == {codec}


def test_append_is_applied_once_per_idempotency_key(spark, name):
    for id in "abb":
        open_table(spark, f"table:{name}").append(
            create_df(spark, [review(id)], REVIEWS), step=IdempotencyKey("stream", id)
        )
    assert values(spark.table(name), "id") == ["a", "b"]


def test_jobs_read_and_update_externally_created_table_without_deleting_its_files(
    spark, name, tmp_path
):
    create_df(spark, [review("a", "login")], REVIEWS).drop("title").write.saveAsTable(
        name
    )
    upsert_reviews(
        spark,
        reviews=f"table:{name}",
        messages=create_df(spark, [make_message(1, 0, "b")], MESSAGES),
    )
    enrich_topics(
        spark,
        reviews=f"table:{name}",
        scores=f"table:{name}_topics",
        topics=["login"],
        scorer=score_word_overlap,
    )
    assert values(spark.table(f"{name}_topics"), "id", "login") == [
        ("a", 1.0),
        ("b", 0.0),
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "a database" / "reviews")), "id"
    ) == ["a"]


def test_missing_source_table_raises(spark, name, tmp_path):
    for missing_table in (name, "no_such_database.reviews"):
        with pytest.raises(FileNotFoundError):
            redact_reviews(
                spark, reviews=f"table:{missing_table}", output=tmp_path / "redacted"
            )


def test_redaction_removes_pii_from_catalog_table_and_storage_location(spark, name):
    messages = create_df(
        spark,
        [make_message(1, 0, id, "ask me@example.com") for id in ("a", None)],
        MESSAGES,
    )
    upsert_reviews(spark, reviews=f"table:{name}", messages=messages)
    table = redact_named_table(spark, reviews=f"table:{name}").table
    (location,) = values(
        spark.sql(f"DESCRIBE EXTENDED {name}").filter("col_name = 'Location'"),
        "data_type",
    )
    assert (
        values(spark.table(name), "review")
        == values(spark.read.parquet(location), "review")
        == ["ask [EMAIL]"]
    )
    assert table.staging.read().isEmpty() and table.quarantine.read().isEmpty()


def test_rejects_in_place_redaction_of_plain_parquet_files(spark, tmp_path):
    reviews_path = append_parquet_file(
        tmp_path, [review("a", "ask me@example.com")], REVIEWS
    )
    with pytest.raises(ValueError, match="would stay readable"):
        redact_reviews(spark, reviews=reviews_path, output=reviews_path)
    with pytest.raises(ValueError, match="only a named table"):
        redact_named_table(spark, reviews=reviews_path)
