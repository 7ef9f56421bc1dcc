import pytest
from pyspark.sql.types import StructType

from starsift.jobs.daily import daily_refresh, load_and_score
from starsift.jobs.wide_table import ReviewTables, build_wide_table, refresh_wide_table
from starsift.operators import merge
from starsift.operators.wide import Country, collect_countries
from starsift.plans.scoring import build_lexicon_scorer
from starsift.plans.wide_table_sql import DAILY_REFRESH
from starsift.schemas import MESSAGES, PAGES, REVIEWS, TABLES, WIDE
from starsift.scoring.overlap import score_word_overlap
from starsift.sources.dataset import KEYED_TABLES, Dataset
from starsift.sources.table import Table
from tests.support import (
    Stopped,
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

UK = Country("gb", "uk", "United-Kingdom", "r1")
GERMANY = Country("de", "germany", "Germany", "r2")


@pytest.fixture
def tables(tmp_path):
    """Create tables with one review in two markets. The key ``late`` has scores but no review yet."""
    reviews = [review("a"), review("a", market="de")]
    rows_by_table = {
        name: reviews if name == "reviews" else [*reviews, review("late")]
        for name in KEYED_TABLES
    }
    return ReviewTables(
        *(
            append_parquet_file(tmp_path / name, rows_by_table[name], TABLES[name])
            for name in KEYED_TABLES
        )
    )


@pytest.mark.parametrize(
    "countries", [[], [UK, UK], [UK, Country("ie", "uk")], [Country("ie", "")]]
)
def test_build_rejects_invalid_country_list(spark, tables, tmp_path, countries):
    with pytest.raises(ValueError):
        build_wide_table(
            spark, tables=tables, countries=countries, output=tmp_path / "wide"
        )


def test_rebuild_overwrites_previous_schema_and_rows(spark, tables, tmp_path):
    Table(spark, tmp_path / "wide").replace(spark.range(3))
    build_wide_table(
        spark, tables=tables, countries=[UK, GERMANY], output=tmp_path / "wide"
    )
    rebuilt_df = build_wide_table(
        spark, tables=tables, countries=[UK], output=tmp_path / "wide"
    ).rows()
    assert rebuilt_df.schema == WIDE
    assert values(rebuilt_df, "country", "id") == [("uk", "a")]


def test_build_supports_per_country_source_tables(spark, tmp_path):
    for path_prefix, score in (("united-kingdom/r1/gb", 0.25), ("germany/r2/de", 0.75)):
        for name in KEYED_TABLES:
            schema_without_market = StructType(
                [field for field in TABLES[name] if field.name != "market"]
            )
            append_parquet_file(
                tmp_path / f"{path_prefix}_{name}",
                [review("a", sentiment_score=score)],
                schema_without_market,
            )
    tables = ReviewTables(
        *(
            f"{tmp_path}/{{country}}/{{replica}}/{{market}}_{name}"
            for name in KEYED_TABLES
        )
    )
    wide_df = build_wide_table(
        spark, tables=tables, countries=[UK, GERMANY], output=tmp_path / "wide"
    ).rows()
    assert values(wide_df, "country", "sentiment_score") == [
        ("germany", 0.75),
        ("uk", 0.25),
    ]


def test_per_country_tables_are_loaded_and_scored_idempotently_without_market_column(
    spark, awkward, tmp_path
):
    schema_without_market = StructType(
        [field for field in REVIEWS if field.name != "market"]
    )
    for market in ("gb", "de"):
        append_parquet_file(
            tmp_path / market / "reviews", [review("a")], schema_without_market
        )
    pages = [
        page(1, 1, [make_record("b"), make_record(None)]),
        page(2, 1, [make_record("c")], market="de"),
    ]
    dataset = Dataset(spark, awkward)
    job_kwargs = {
        "tables": ReviewTables(
            *(f"{tmp_path}/{{market}}/{name}" for name in KEYED_TABLES)
        ),
        "pages": append_parquet_file(tmp_path / "pages", pages, PAGES),
        "products": dataset.read("tracked_products"),
        "today": "2025-01-10",
        "sentiment_scorer": build_lexicon_scorer(dataset),
        "topic_scorer": score_word_overlap,
    }
    for run_id in ("first", "second"):
        results = daily_refresh(
            spark, **job_kwargs, countries=[UK], output=tmp_path / "wide", run=run_id
        )
    for result in results.values():
        assert values(result.rows(), "id") == ["a", "b"]
        assert "market" not in spark.read.parquet(*result.rows().inputFiles()).columns
    assert values(results["gb/ingest"].table.quarantine.read(), "market", "id") == [
        ("gb", None)
    ]
    assert [path.name for path in (tmp_path / "de").rglob("*")] == [
        "reviews",
        "part-00000.parquet",
    ]
    with pytest.raises(ValueError, match="no market column"):
        load_and_score(
            spark, **job_kwargs | {"tables": job_kwargs["tables"].of(GERMANY)}
        )


def test_skips_topic_table_row_counts_when_scoring_all_reviews(
    spark, awkward, monkeypatch
):
    counted_locations = []
    original_row_count = Table.row_count

    def row_count_spy(table, schema):
        counted_locations.append(table.location)
        return original_row_count(table, schema)

    monkeypatch.setattr(Table, "row_count", row_count_spy)
    monkeypatch.setattr(merge, "_FEW_KEYS", 0)
    dataset = Dataset(spark, awkward)
    tables = ReviewTables(*map(dataset.working_copy, KEYED_TABLES))
    ingest_kwargs = {
        "pages": dataset.location("review_pages"),
        "products": dataset.read("tracked_products"),
        "today": "2025-01-19",
    }
    load_and_score(
        spark,
        tables=tables,
        **ingest_kwargs,
        sentiment_scorer=build_lexicon_scorer(dataset),
        topic_scorer=score_word_overlap,
    )
    assert counted_locations == [tables.reviews]


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tables, tmp_path, nothing_is_small
):
    job_kwargs = {
        "tables": tables,
        "countries": [UK, GERMANY],
        "output": tmp_path / "wide",
    }
    initial_df = build_wide_table(spark, **job_kwargs).rows()
    messages = [
        make_message(1, 0, "a", "edited"),
        make_message(2, 0, "late", "new"),
        make_message(3, 0, "unscored"),
    ]
    for _ in range(2):
        wide_df = refresh_wide_table(
            spark, **job_kwargs, messages=create_df(spark, messages, MESSAGES)
        ).rows()
        assert values(wide_df, "country", "review") == [
            ("germany", "fine"),
            ("uk", "edited"),
            ("uk", "new"),
        ]
    assert {path for path in initial_df.inputFiles() if "germany" in path} <= set(
        wide_df.inputFiles()
    )


def test_daily_refresh_resumes_after_failure_in_each_job(spark, awkward):
    dataset = Dataset(spark, awkward)
    job_kwargs = {
        "pages": dataset.location("review_pages"),
        "tables": ReviewTables(*map(dataset.working_copy, KEYED_TABLES)),
        "output": dataset.output("wide"),
        "products": dataset.read("tracked_products"),
        "countries": collect_countries(dataset.read("markets")),
        "today": "2025-01-19",
        "sentiment_scorer": build_lexicon_scorer(dataset),
        "topic_scorer": score_word_overlap,
    }
    output_table = Table(spark, job_kwargs["output"])
    output_table.replace(spark.range(3))
    # Each retry completes the previously interrupted job, then fails after the next job stages its output.
    for fail_at in (1, 2, 2, 2, 2):
        with fail_before_publishing("main", fail_at), pytest.raises(Stopped):
            daily_refresh(spark, **job_kwargs)
        assert output_table.read().count() == 3

    results = daily_refresh(spark, **job_kwargs)
    assert_same_rows(results["wide_table"].rows(), run_sql(awkward, DAILY_REFRESH))
    assert [result.version.number for result in results.values()] == [2] * 5
    for job_name in ("ingest", "sentiment", "complaints", "needs"):
        result = results[job_name]
        assert result.table.staging.version().number == 2
        assert (
            result.counts["rows_rejected"] == result.table.quarantine.read().count() > 0
        )
