import pytest

from starsift.jobs.erase import erase_deleted
from starsift.jobs.wide_table import ReviewTables, build_wide_table
from starsift.operators.wide import Country
from starsift.schemas import MESSAGES, REVIEWS, TABLES
from starsift.sources.dataset import KEYED_TABLES
from starsift.sources.table import Table
from tests.support import (
    Stopped,
    create_df,
    append_parquet_file,
    make_message,
    review,
    fail_before_publishing,
    values,
)


@pytest.fixture
def parameters(spark, tmp_path):
    messages = [
        make_message(1, 0, "restored", deleted=True),
        make_message(2, 1, "restored"),
        make_message(3, 0, "told", deleted=True),
    ]
    return {
        "tables": ReviewTables(*(tmp_path / name for name in KEYED_TABLES)),
        "wide": tmp_path / "wide",
        "countries": [Country("gb", "uk"), Country("de", "germany")],
        "messages": create_df(spark, messages, MESSAGES),
    }


def test_erase_resumes_after_crash_and_is_idempotent(spark, tmp_path, parameters):
    rows = [review(id, deleted=True) for id in ("flagged", "restored")] + [
        review("told"),
        review("told", market="de"),
    ]
    for name in KEYED_TABLES:
        Table(spark, tmp_path / name).replace(create_df(spark, rows, TABLES[name]))
    build_wide_table(
        spark,
        tables=parameters["tables"],
        countries=parameters["countries"],
        output=parameters["wide"],
    )
    with fail_before_publishing("main", 3), pytest.raises(Stopped):
        erase_deleted(spark, **parameters)

    for _ in range(2):
        erase_deleted(spark, **parameters)
    for table in (Table(spark, tmp_path / name) for name in (*KEYED_TABLES, "wide")):
        assert (
            values(table.read(), "id") == ["restored", "told"]
            and table.version().number == 2
        )
    assert values(Table(spark, tmp_path / "reviews", "erased").read()) == [
        ("flagged", "gb"),
        ("told", "gb"),
    ]


def test_rejects_plain_parquet_files_that_would_remain_readable(
    spark, tmp_path, parameters
):
    append_parquet_file(tmp_path / "reviews", [review("told")], REVIEWS)
    with pytest.raises(ValueError, match="would stay readable"):
        erase_deleted(spark, **parameters)
