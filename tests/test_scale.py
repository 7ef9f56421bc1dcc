"""Query plan properties that only matter on large or skewed data."""

import math
import re
import uuid

import pytest
from pyspark.sql import functions as F

from starsift.jobs.maintenance import deduplicate_reviews
from starsift.jobs.upsert import upsert_reviews
from starsift.jobs.wide_table import ReviewTables, build_wide_table
from starsift.operators import joins
from starsift.operators.filters import filter_pending
from starsift.operators.joins import HotKeys, KeyPrefilter, join_on_key, skew_aware_join
from starsift.operators.merge import MergeSpec
from starsift.operators.sequences import OrderedGroups
from starsift.operators.sizes import repartition_small_input
from starsift.operators.wide import collect_countries
from starsift.plans.catalog import QUERIES, get_expected_sql
from starsift.plans.monitoring_sql import REVIEW_EDIT_HISTORY
from starsift.reports.feed import build_edit_history
from starsift.schemas import COMPLAINTS, KEY_COLUMNS, MESSAGES, NEEDS, REVIEWS
from starsift.session import temporary_config
from starsift.sources.catalog import create_database
from starsift.sources.dataset import KEYED_TABLES, Dataset
from starsift.sources.staging import stage_batch
from starsift.sources.table import Table
from tests.awkward import build_static_tables, write_tables
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    append_parquet_file,
    make_message,
    get_optimized_plan,
    review,
    run_sql,
    values,
)

NUM_COPIES = 20_000


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by disabling auto-broadcast joins and lowering the skew threshold to 20 KB."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with temporary_config(spark, overrides):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture each DataFrame passed to Table.write, in call order."""
    written_dfs, original_write = [], Table.write

    def spy_write(table, df, *args, **kwargs):
        written_dfs.append(df)
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "write", spy_write)
    return written_dfs


@pytest.fixture(scope="module")
def copies(tmp_path_factory):
    """Write 20,000 copies of one review to each of the four keyed tables, making their join too large to materialize."""
    row = review(
        "hot",
        stars=1,
        version="1.0",
        sentiment_score=-1,
        **dict.fromkeys(NEEDS + COMPLAINTS, 1),
    )
    return write_tables(
        tmp_path_factory.mktemp("copies"),
        build_static_tables() | dict.fromkeys(KEYED_TABLES, [row] * NUM_COPIES),
    )


def create_keyed_df(spark, value_column, hot):
    key_expr = "IF(id % 3 = 0, 0, id)" if hot else "id"
    columns = (
        f"md5(string({key_expr})) AS id",
        "'gb' AS market",
        f"md5('{value_column}' || id) AS {value_column}",
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(*columns)


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("country_weekly_scorecard", "row_count", NUM_COPIES**4),
        ("topic_monthly_share", "mentions", NUM_COPIES**4),
        ("topic_impact", "rows_with", NUM_COPIES**4),
        ("enrichment_coverage", "wide_rows", NUM_COPIES**4),
        ("star_drivers", "row_count", NUM_COPIES**3),
        ("complaint_spikes", "mentions", NUM_COPIES**2),
        ("version_top_complaints", "mentions", NUM_COPIES**2),
        ("need_complaint_overlap", "joint_mentions", NUM_COPIES**2),
        ("release_rating_change", "pairs", NUM_COPIES**2),
        ("star_sentiment_agreement", "pairs", NUM_COPIES**2),
        ("score_drift", "scores", NUM_COPIES**2),
        ("scorer_agreement", "true_pos + false_neg", NUM_COPIES**2),
        ("approx_sentiment_quantiles", "n", NUM_COPIES**2),
        ("unanswered_negative_reviews", "place", 1),
    ],
)
def test_reports_count_joined_rows_without_materializing_them(
    spark, copies, name, column, expected
):
    assert set(values(QUERIES[name](spark, copies).selectExpr(column))) == {(expected,)}


def count_rows_per_partition(spark, df):
    with temporary_config(spark, {"spark.sql.adaptive.enabled": "false"}):
        return values(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )


@pytest.mark.parametrize("hot_table", range(4))
def test_join_salts_hot_key_in_any_input_table(spark, as_if_large, hot_table):
    dfs = (
        create_keyed_df(spark, f"value_{index}", index == hot_table)
        for index in range(4)
    )
    partition_sizes = count_rows_per_partition(spark, join_on_key(*dfs, piece_rows=100))
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1_500


def test_join_salts_key_skewed_only_by_fan_out(spark, as_if_large):
    dfs = (
        spark.range(300).selectExpr(
            "'a' AS id", "'gb' AS market", f"id AS value_{index}"
        )
        for index in range(3)
    )
    partition_sizes = count_rows_per_partition(spark, join_on_key(*dfs))
    assert sum(partition_sizes) == 300**3 and max(partition_sizes) < 0.1 * 300**3


def test_every_key_with_forty_rows_per_table_is_salted(spark, tmp_path):
    df = spark.read.parquet(
        append_parquet_file(
            tmp_path, [review(str(i)) for i in range(200)] * 40, REVIEWS
        )
    )
    assert (
        values(joins._hot_keys([df] * 4, joins.PIECE_ROWS), "_shares")
        == [[3, 3, 3, 3]] * 200
    )


@pytest.mark.parametrize(
    "counts", [(100, 100, 100, 100), (1, 3, 5_000, 400), (1, 200_000, 1, 1)]
)
def test_salt_bucket_size_is_bounded_for_any_key_distribution(spark, counts):
    dfs = [
        spark.range(count).selectExpr("'a' AS id", "'gb' AS market") for count in counts
    ]
    (salt_factors,) = values(joins._hot_keys(dfs, joins.PIECE_ROWS), "_shares")
    assert (
        joins.PIECE_ROWS / 2
        < math.prod(counts) / math.prod(salt_factors)
        <= joins.PIECE_ROWS
    )


def test_wide_join_shuffles_each_table_once(
    spark, sample, as_if_large, nothing_is_small
):
    assert (
        get_final_plan(QUERIES["obt_project"](spark, sample)).count(
            "Exchange hashpartitioning"
        )
        == 4
    )


def test_writing_wide_table_to_catalog_adds_no_shuffle(
    spark, awkward, tmp_path, as_if_large, written
):
    dataset = Dataset(spark, awkward)
    database = f"test_{uuid.uuid4().hex}"
    create_database(spark, database, str(tmp_path))
    tables = ReviewTables(*map(dataset.location, KEYED_TABLES))
    countries = collect_countries(dataset.read("markets"))
    build_wide_table(
        spark, tables=tables, countries=countries, output=f"table:{database}.wide"
    )
    assert get_final_plan(written[-1]).count("Exchange hashpartitioning") == 4
    assert_same_rows(
        spark.table(f"{database}.wide"), run_sql(awkward, get_expected_sql("build_obt"))
    )


def test_join_distinguishes_keys_with_hash_collisions(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(original_xxhash64(*columns), 3)
    )
    left_df = create_scores_df(spark, range(30), 0)
    right_df = create_scores_df(spark, range(20, 50), 1).withColumnRenamed(
        "score", "other"
    )
    joined_df = join_on_key(left_df, right_df, piece_rows=4)
    assert joined_df.columns == ["id", "market", "score", "other"]
    assert values(joined_df) == [
        (str(review_id), "gb", 0, 1) for review_id in range(20, 30)
    ]


def test_salting_preserves_join_result(spark, awkward, nothing_is_small):
    salted_df = join_on_key(
        *Dataset(spark, awkward).tables(*KEYED_TABLES), piece_rows=3
    )
    assert "_salt" in get_optimized_plan(salted_df)
    assert_same_rows(salted_df, run_sql(awkward, get_expected_sql("enrichment_join")))


def test_stale_hot_keys_preserve_join_result(spark, awkward):
    dfs = Dataset(spark, awkward).tables(*KEYED_TABLES)
    salted_df = join_on_key(*dfs, hot_keys=HotKeys(dfs[::-1], piece_rows=3))
    assert "_salt" in get_optimized_plan(salted_df)
    assert_same_rows(salted_df, run_sql(awkward, get_expected_sql("enrichment_join")))


def test_publish_detects_hot_keys_once_including_keys_from_incoming_messages(
    spark, tmp_path, monkeypatch
):
    hot_key_dfs = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(*args):
        hot_key_dfs.append(original_hot_keys(*args))
        return hot_key_dfs[-1]

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    existing_reviews = [review("a"), review("a", None), review(None)]
    score_tables = dict.fromkeys(
        KEYED_TABLES[1:], existing_reviews + [review("late"), review("never")] * 40
    )
    messages = [
        make_message(1, 0, "late"),
        make_message(2, 0, "late", None),
        make_message(3, 0, None),
    ]
    data_dir = write_tables(
        tmp_path,
        build_static_tables()
        | score_tables
        | {"reviews": existing_reviews, "review_messages": messages},
    )
    metrics_df = QUERIES["publish_named_tables"](spark, data_dir)
    assert_same_rows(
        metrics_df, run_sql(data_dir, get_expected_sql("publish_named_tables"))
    )
    assert len(hot_key_dfs) == 1 and values(hot_key_dfs[0], "_shares") == [[1, 2, 2, 2]]


def test_skew_join_splits_hot_key_when_joining_aggregate(spark, as_if_large):
    key_counts_df = (
        create_keyed_df(spark, "score", hot=False).groupBy(*KEY_COLUMNS).count()
    )
    assert "skew=true" in get_final_plan(
        skew_aware_join(
            create_keyed_df(spark, "text", hot=True), key_counts_df, KEY_COLUMNS
        )
    )


def test_merge_uses_skew_join_for_hot_target_key(spark, as_if_large):
    merged_df = MergeSpec().apply(
        create_keyed_df(spark, "text", hot=True),
        create_keyed_df(spark, "text", hot=False),
    )
    assert "skew=true" in get_final_plan(merged_df)


def test_small_batch_prefilter_is_exact_and_avoids_shuffle(spark, as_if_large):
    target_df = create_keyed_df(spark, "text", hot=False)
    batch_df = create_keyed_df(spark, "text", hot=False).where("id < '1'")
    prefilter = KeyPrefilter(batch_df, batch_df.count())
    assert "Exchange hashpartitioning" not in get_final_plan(
        prefilter.others(target_df)
    )
    assert (
        prefilter.candidates(target_df).count(),
        prefilter.others(target_df).count(),
    ) == (batch_df.count(), 30_000 - batch_df.count())


def test_large_batch_prefilter_has_bounded_size_and_few_false_positives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 400)
    target_df = create_keyed_df(spark, "text", hot=False)
    batch_df = create_keyed_df(spark, "text", hot=False).where("id < '1'")
    prefilter = KeyPrefilter(batch_df, joins.MAX_BROADCAST_ROWS + 1)
    candidates_df = prefilter.candidates(target_df)
    excluded_df = prefilter.others(target_df)
    assert prefilter._marks.count() <= 400 < batch_df.count() / 4
    assert (
        batch_df.subtract(candidates_df).isEmpty()
        and candidates_df.count() < batch_df.count() + 0.03 * 30_000
    )
    assert_same_rows(candidates_df.union(excluded_df), target_df)
    assert set(
        re.findall(r"Exchange hashpartitioning\((\w+)", get_final_plan(excluded_df))
    ) == {"_word"}


def create_scores_df(spark, id_range, score, market="gb"):
    ids_df = spark.range(id_range.start, id_range.stop)
    return ids_df.selectExpr(
        f"'{market}' AS market", "string(id) AS id", f"{score}D AS score"
    )


@pytest.mark.parametrize(("stored", "sieves"), [(12_000, 0), (40_000, 1)])
def test_large_merge_broadcasts_at_most_one_prefilter(
    spark, tmp_path, written, stored, sieves
):
    table = Table(spark, tmp_path)
    table.replace(
        create_scores_df(spark, range(stored), 0).union(
            create_scores_df(spark, range(5), 0, "de")
        )
    )
    other_market_files = {file for file in table.read().inputFiles() if "=de/" in file}
    MergeSpec().into(
        table,
        stage_batch(
            table, create_scores_df(spark, range(stored - 11_000, stored + 1_000), 1)
        ),
    )
    assert (
        len(re.findall(r"- BroadcastExchange", get_final_plan(written[-1]))) == sieves
    )
    assert values(table.read().groupBy("score").count()) == [
        (0, stored - 11_000 + 5),
        (1, 12_000),
    ]
    assert other_market_files and other_market_files < set(table.read().inputFiles())


@pytest.mark.parametrize("market", [None, "gb"])
@pytest.mark.parametrize("stored", [12_000, 40_000])
def test_large_merge_reuses_batch_shuffle_for_both_joins(
    spark, tmp_path, written, stored, market
):
    table = Table(spark, tmp_path, market=market)
    table.replace(create_scores_df(spark, range(stored), 0))
    MergeSpec().into(
        table,
        stage_batch(
            table, create_scores_df(spark, range(stored - 11_000, stored + 1_000), 1)
        ),
    )
    plan = get_final_plan(written[-1])
    assert re.findall(r"SortMergeJoin.*(Left\w+)", plan) == ["LeftOuter", "LeftAnti"]
    assert len(re.findall(r"ReusedExchange .*hashpartitioning", plan)) == 1


def test_merge_uses_skew_join_for_hot_target_key_when_most_rows_match(
    spark, as_if_large
):
    target_df = create_keyed_df(spark, "text", hot=True)
    batch_df = create_keyed_df(spark, "text", hot=False)
    assert "skew=true" in get_final_plan(
        MergeSpec().apply(target_df, batch_df, most_match=True)
    )


def test_filter_pending_does_not_broadcast_processed_keys(spark):
    pending_df = filter_pending(
        create_scores_df(spark, range(1_000), 0), create_scores_df(spark, range(999), 0)
    )
    assert "Broadcast" not in get_final_plan(pending_df) and values(
        pending_df, "id"
    ) == ["999"]


def test_upsert_and_deduplicate_write_few_files_regardless_of_task_count(
    spark, tmp_path, nothing_is_small
):
    rows = [
        review(str(i), date=f"2024-{i % 3 + 1:02d}-01T00:00:00") for i in range(400)
    ]
    for file_index in range(8):
        location = append_parquet_file(tmp_path, rows[file_index::8], REVIEWS)
    messages_df = create_df(
        spark,
        [make_message(i, 0, None) | row for i, row in enumerate(rows[::2])],
        MESSAGES,
    )
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_config(spark, overrides):
        first_upsert, second_upsert = (
            upsert_reviews(spark, reviews=location, messages=messages_df)
            for _ in range(2)
        )
        deduplicated = deduplicate_reviews(spark, reviews=location)
    assert [
        len(result.rows().inputFiles())
        for result in (first_upsert, second_upsert, deduplicated)
    ] == [3, 6, 3]


@pytest.mark.parametrize(
    "name", ["ingest_reviews", "refresh_obt_incremental", "stream_obt"]
)
def test_batches_too_large_to_broadcast_produce_same_results(
    spark, awkward, nothing_is_small, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        QUERIES[name](spark, awkward), run_sql(awkward, get_expected_sql(name))
    )


def test_large_group_is_chunked_even_when_all_timestamps_tie(spark):
    df = spark.range(3_000).selectExpr(
        "IF(id < 2000, -1, id) AS key", "0 AS time", "id AS number"
    )
    small_groups_df, chunked_df = OrderedGroups(
        ["key"], ["time", "number"], piece_rows=200
    ).split(df)
    chunk_sizes = values(chunked_df.groupBy("_piece").count(), "count")
    assert (small_groups_df.count(), sum(chunk_sizes)) == (1_000, 2_000)
    assert max(chunk_sizes) < 400


@pytest.mark.parametrize("piece_rows", [2, 7])
def test_chunking_preserves_edit_history(spark, awkward, piece_rows):
    history_df = build_edit_history(
        Dataset(spark, awkward).read("review_messages"), piece_rows
    )
    assert_same_rows(history_df, run_sql(awkward, REVIEW_EDIT_HISTORY))


def test_only_input_with_few_files_is_repartitioned(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for _ in range(parallelism):
        append_parquet_file(tmp_path, [review("a")], REVIEWS)
    multi_file_df = spark.read.parquet(str(tmp_path))
    single_file_df = spark.read.parquet(str(tmp_path / "part-00000.parquet"))
    assert repartition_small_input(multi_file_df) is multi_file_df
    assert (
        "RoundRobin" in get_final_plan(repartition_small_input(single_file_df))
    ) == (parallelism > 2)


@pytest.mark.parametrize(
    "name",
    ["sentiment_score", "zero_shot_topics", "zero_shot_best_topic", "scorer_agreement"],
)
def test_built_in_scorers_run_in_jvm_and_tokenize_each_text_once(spark, sample, name):
    df = QUERIES[name](spark, sample)
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", get_final_plan(df)
    )
    assert get_optimized_plan(df).count("regexp_extract_all(lower(") == 1


@pytest.mark.parametrize(
    "name", ["review_json_flatten", "ingest_metrics", "approx_distinct_reviews"]
)
def test_json_body_is_parsed_once_with_one_fallback_for_schema_mismatch(
    spark, sample, name
):
    assert get_optimized_plan(QUERIES[name](spark, sample)).count("from_json(") == 2


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("day_filter", "StringStartsWith(date"),
        ("start_date_filter", "GreaterThanOrEqual(date"),
    ],
)
def test_date_filters_are_pushed_down(spark, sample, name, pushed):
    with temporary_config(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in get_final_plan(QUERIES[name](spark, sample))


def test_iso_week_filter_is_pushed_down_as_one_range_per_year(spark, awkward):
    week_df = QUERIES["isoweek_filter"](spark, awkward)
    with temporary_config(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_final_plan(week_df).split("PushedFilters")[1]
    assert sorted(re.findall(r"GreaterThanOrEqual\(date,(.{10})", pushed_filters)) == [
        "2024-01-01",
        "2024-12-30",
    ]


def test_window_group_limits_apply_before_shuffles(spark, sample, as_if_large):
    plan = get_final_plan(QUERIES["unanswered_negative_reviews"](spark, sample))
    assert len(re.findall(r"WindowGroupLimit .*Partial", plan)) == 3
