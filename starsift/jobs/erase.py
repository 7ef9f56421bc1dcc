"""Hard-delete removed reviews. Merges only soft-delete them and retain their text."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.outcome import log_job_result, require_parameters
from starsift.jobs.wide_table import ReviewTables
from starsift.operators.filters import filter_pending
from starsift.operators.keys import MESSAGE_ORDER, drop_null_keys, get_latest_messages
from starsift.operators.merge import delete_by_keys
from starsift.operators.wide import (
    Country,
    validate_countries,
    filter_by_countries,
    with_market,
)
from starsift.schemas import KEY_COLUMNS, REVIEWS
from starsift.session import materialize
from starsift.sources.catalog import open_keyed_table, open_table
from starsift.sources.contents import Transform
from starsift.sources.dataset import KEYED_TABLES
from starsift.sources.staging import clear_staging_and_quarantine
from starsift.sources.table import Table


def taken_down(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the keys whose latest message is a delete, or that have a soft-deleted row and no message."""
    latest_messages = get_latest_messages(
        messages.select(*KEY_COLUMNS, *MESSAGE_ORDER, "deleted")
    )
    soft_deleted_keys = (
        drop_null_keys(reviews).filter("deleted").select(*KEY_COLUMNS).distinct()
    )
    return (
        latest_messages.filter("deleted")
        .select(*KEY_COLUMNS)
        .union(soft_deleted_keys.join(latest_messages, KEY_COLUMNS, "left_anti"))
    )


def erase_deleted(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    wide: str,
    countries: Sequence[Country],
    messages: DataFrame,
) -> DataFrame:
    """Hard-delete all rows of removed reviews from the four source tables and the ``wide`` table.

    Deleted keys are appended to the reviews table's ``erased`` side table. The reviews table is processed last, so
    a rerun after an interruption finds the same keys. Tables with no matching keys are not rewritten. Replaced
    directories are no longer referenced by any table but remain on disk until you remove them.

    Returns ``rows_before``, ``rows_after`` and ``ids_erased`` per ``table_name`` and ``market``.
    """
    require_parameters(tables=tables, wide=wide, countries=countries, messages=messages)
    validate_countries(countries)
    keyed_tables = dict(
        zip(
            KEYED_TABLES,
            (
                open_keyed_table(spark, location)
                for location, _ in tables.with_schemas()
            ),
            strict=True,
        )
    )
    reviews_table = keyed_tables["reviews"]
    wide_table = open_table(spark, wide)
    if plain_file_tables := [
        table
        for table in (*keyed_tables.values(), wide_table)
        if table.shows_plain_files()
    ]:
        raise ValueError(
            f"the plain files of the {plain_file_tables[0]} would stay readable; copy it to a new table first"
        )

    keys = materialize(taken_down(reviews_table.read(REVIEWS), messages), "taken-down")
    key_count = keys.count()
    erased_table = reviews_table.side_table("erased")
    new_keys = filter_pending(keys, erased_table.read_or_empty(keys.schema))
    if not erased_table.exists() or not new_keys.isEmpty():
        erased_table.append(new_keys)

    wide_keys = filter_by_countries(keys, countries).select("id", "country")
    summaries = [
        _erase_from_table(
            "wide",
            wide_table,
            wide_keys,
            key_count,
            lambda df: with_market(df, countries),
        )
    ]
    summaries += [
        _erase_from_table(name, table, keys, key_count, lambda df: df)
        for name, table in reversed(keyed_tables.items())
    ]
    return reduce(DataFrame.union, summaries)


def _erase_from_table(
    table_name: str,
    table: Table,
    keys: DataFrame,
    key_count: int,
    add_market: Transform,
) -> DataFrame:
    def count_by_market(df: DataFrame, alias: str) -> DataFrame:
        return add_market(df).groupBy("market").agg(F.count("*").alias(alias))

    before_df = table.read()
    if key_count:
        clear_staging_and_quarantine(table)
    log_job_result("erase_deleted", table, delete_by_keys(table, keys, key_count))
    erased_keys = (
        before_df.select(*keys.columns).join(keys, keys.columns, "left_semi").distinct()
    )
    return (
        count_by_market(before_df, "rows_before")
        .join(count_by_market(table.read(), "rows_after"), "market", "left")
        .join(count_by_market(erased_keys, "ids_erased"), "market", "left")
        .select(F.lit(table_name).alias("table_name"), "*")
        .fillna(0)
    )
