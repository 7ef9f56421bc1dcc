from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.schemas import REVIEWS, SENTIMENT, build_score_schema
from starsift.session import (
    TUNING_DEFAULTS,
    new_scratch_location,
    temporary_config,
    get_shared_dir,
    apply_tuning_defaults,
)
from starsift.sources.dataset import Dataset
from starsift.sources.files import distribute_to_executors
from starsift.sources.staging import ERROR, mark_rejects, stage_batch
from starsift.sources.table import IdempotencyKey, Table
from tests.support import (
    inject_task_failure,
    create_df,
    append_parquet_file,
    review,
    scores,
    values,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table é%20")


def rows(spark, *review_ids, **fields):
    return create_df(
        spark, [review(review_id, **fields) for review_id in review_ids], REVIEWS
    )


def test_replace_overwrites_rows_and_schema_without_affecting_existing_readers(
    spark, table
):
    table.replace(rows(spark, "a", "b"))
    snapshot_df = table.read()
    assert table.replace(snapshot_df.filter("id = 'a'").select("id")).counts == {
        "rows_written": 1
    }
    assert values(table.read()) == [("a",)]
    assert values(snapshot_df, "id") == ["a", "b"]


def rewrite_all(table, new_rows):
    return table.rewrite(lambda df: df, lambda _: new_rows, REVIEWS)


@pytest.mark.parametrize("write", [Table.replace, Table.append, rewrite_all])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.replace(rows(spark, "a"))
    with pytest.raises(Exception, match="the disk is gone"):
        write(table, inject_task_failure(table.read()))
    assert values(table.read(), "id") == ["a"]
    table.append(rows(spark, "b"))
    assert values(table.read(), "id") == ["a", "b"]


def test_missing_table_raises_on_read_but_not_on_read_or_empty(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read_or_empty(SENTIMENT).schema == SENTIMENT
    assert table.read_or_empty(SENTIMENT).count() == 0


def test_append_is_applied_once_per_idempotency_key(spark, table):
    for batch_id in ("0", "1", "1"):
        table.append(rows(spark, batch_id), step=IdempotencyKey("stream", batch_id))
    assert values(table.read(), "id") == ["0", "1"]


def test_publish_fails_on_concurrent_write_conflict(spark, table):
    base_version = table.replace(rows(spark, "a"))
    table.append(rows(spark, "b"))
    with pytest.raises(FileExistsError):
        table.publish(*table.write(rows(spark, "c")), after=base_version)
    assert values(table.read(), "id") == ["a", "b"]


def test_append_rejects_column_type_change(spark, table):
    table.replace(rows(spark, "a"))
    with pytest.raises(ValueError, match="stars"):
        table.append(rows(spark, "b").withColumn("stars", F.lit("five")))


def test_plain_partitioned_parquet_can_be_rewritten_in_place(spark, tmp_path):
    rows(spark, "a").union(rows(spark, "b", market="de")).write.partitionBy(
        "market"
    ).parquet(str(tmp_path / "t"))
    table = Table(spark, tmp_path / "t")
    table.rewrite(
        lambda df: df.filter("id = 'a'"),
        lambda df: df.withColumn("review", F.lit("new")),
        REVIEWS,
    )
    assert values(table.read(), "market", "id", "review") == [
        ("de", "b", "fine"),
        ("gb", "a", "new"),
    ]


def test_rewrite_preserves_column_missing_from_some_parquet_files(spark, tmp_path):
    append_parquet_file(tmp_path, [scores("old", a=0.1)], build_score_schema("a"))
    table = Table(
        spark,
        append_parquet_file(
            tmp_path, [scores("new", a=0.2, b=0.3)], build_score_schema("ab")
        ),
    )
    table.rewrite(lambda df: df, lambda df: df, build_score_schema("a"))
    assert values(table.read(), "id", "b") == [("new", 0.3), ("old", None)]


def test_table_can_combine_written_and_staged_files(spark, table):
    table.replace(rows(spark, "a"))
    staged = stage_batch(table, rows(spark, "b", "c").repartition(2))
    table.extend(staged.contents, staged.counts)
    assert values(table.read(), "id") == ["a", "b", "c"]
    table.rewrite(
        lambda df: df.filter("id = 'b'"), lambda df: df.filter("id != 'b'"), REVIEWS
    )
    assert values(table.read(), "id") == ["a", "c"]


def test_table_reads_versions_published_by_another_instance(spark, table):
    table.replace(rows(spark, "a"))
    assert table.version().number == 1
    for review_id in "bc":
        Table(spark, table.location).append(rows(spark, review_id))
    assert values(table.read(), "id") == ["a", "b", "c"]


def test_rewriting_working_copy_leaves_source_unchanged(spark, tmp_path):
    source_dir = append_parquet_file(
        tmp_path / "reviews.parquet", [review("a")], REVIEWS
    )
    table = Table(spark, Dataset(spark, tmp_path).working_copy("reviews"))
    table.rewrite(lambda df: df, lambda df: df.limit(0), REVIEWS)
    assert table.read().count() == 0
    assert [path.name for path in Path(source_dir).iterdir()] == ["part-00000.parquet"]


def test_rewrite_preserves_unaffected_partitions(spark, table):
    markets = ["a b", "c/d", "e%20f", "[g]", "007"]
    table.replace(
        create_df(
            spark, [review(market, market=market) for market in markets], REVIEWS
        ),
        partition_by=["market"],
    )
    for market in markets:
        files_before = set(table.read().inputFiles())
        predicate = F.col("id") == market
        table.rewrite(
            lambda df, predicate=predicate: df.filter(predicate),
            lambda df: df.fillna({"title": "seen"}),
            REVIEWS,
        )
        assert len(files_before - set(table.read().inputFiles())) == 1
    assert values(table.read(), "market", "id", "title") == [
        (market, market, "seen") for market in sorted(markets)
    ]


def test_table_operations_leave_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    table = Table(session, tmp_path)
    table.replace(session.range(3))
    assert table.read().count() == 3
    assert [session.conf.get(config_key, None) for config_key in TUNING_DEFAULTS] == [
        None
    ] * len(TUNING_DEFAULTS)


def test_staging_accepts_or_rejects_each_row_once_with_nondeterministic_validation(
    spark, table
):
    batch_df = spark.range(200).selectExpr("'gb' AS market", "string(id) AS id")
    random_error = F.expr(
        "IF(reflect('java.lang.Math', 'random') < '0.5', 'unlucky', NULL)"
    )
    staged = stage_batch(table, mark_rejects(batch_df, random_error))
    accepted_ids = values(table.staging.read(), "id")
    rejected_ids = values(table.quarantine.read(), "id")
    assert sorted(accepted_ids + rejected_ids) == values(batch_df, "id")
    assert staged.counts == {
        "rows_staged": len(accepted_ids),
        "rows_rejected": len(rejected_ids),
    }
    assert set(values(table.quarantine.read(), ERROR)) == {"unlucky"}
    assert table.staging.read().columns == ["market", "id"]


def test_remote_directory_is_distributed_to_executors(spark, tmp_path):
    (tmp_path / "remote-model").mkdir()
    (tmp_path / "remote-model" / "weights").write_text("42")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./models", tmp_path.as_uri()
    )
    get_local_dir = distribute_to_executors(spark, "viewfs://store/models/remote-model")
    assert values(
        spark.range(1).select(
            F.udf(lambda: Path(get_local_dir(), "weights").read_text())()
        )
    ) == [("42",)]


def test_scratch_location_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_location(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_tuning_defaults_do_not_override_session_config(spark):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with temporary_config(spark, {config_key: "false"}):
        apply_tuning_defaults(spark)
        assert spark.conf.get(config_key) == "false"
