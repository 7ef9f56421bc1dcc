"""Helpers for building small test tables and comparing results."""

import datetime
import io
import itertools
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import TABLES
from starsift.sources.table import Table

START = datetime.datetime(2025, 1, 13, tzinfo=datetime.UTC)


def timestamp_at(minutes: float) -> datetime.datetime:
    return START + datetime.timedelta(minutes=minutes)


def review(
    id: str | None,
    text: str | None = "fine",
    date: str | None = "2025-01-10T12:00:00",
    **fields,
) -> dict:
    row = {
        "market": "gb",
        "id": id,
        "review": text,
        "date": date,
        "product_id": 1,
        **fields,
    }
    return {**row, "stars": None if row.get("stars") is None else Decimal(row["stars"])}


def make_message(
    message_id: int, minutes: float, id: str | None, text: str | None = "fine", **fields
) -> dict:
    return {
        "message_id": message_id,
        "published_at": timestamp_at(minutes),
        **review(id, text, **fields),
    }


def make_record(
    id: str | None,
    text: str | None = "fine",
    date: str | None = "2025-01-10T12:00:00",
    **fields,
) -> dict:
    return {
        "id": id,
        "review": text,
        "date": date,
        "product_id": 1,
        "stars": "4.00",
        **fields,
    }


def page(
    fetch_id: int,
    number: int,
    records: list | None = None,
    minutes: float = 0,
    **fields,
) -> dict:
    metadata = {
        "fetch_id": fetch_id,
        "page": number,
        "market": "gb",
        "product_id": 1,
        "fetched_at": timestamp_at(minutes),
    }
    return {
        **metadata,
        "status": 200,
        "body": json.dumps({"reviews": records or []}),
        **fields,
    }


def scores(id: str | None, market: str = "gb", **values: float | None) -> dict:
    return {"market": market, "id": id, **values}


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def append_parquet_file(folder: Path, rows: Iterable[dict], schema: StructType) -> str:
    """Write rows to a new Parquet part file in ``folder`` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema),
        folder / f"part-{len(list(folder.iterdir())):05d}.parquet",
    )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if one column is given."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error inside a Spark task when evaluated."""
    return df.where(F.raise_error(F.lit("the disk is gone")).isNull())


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def fail_before_publishing(name: str = "main", number: int = 1) -> Iterator[None]:
    """Raise ``Stopped`` before the ``number``-th publish in this context of a table or side table called ``name``."""
    call_counter = itertools.count(1)
    original_publish = Table.publish

    def publish_or_fail(table, *args, **kwargs):
        if table.name == name and next(call_counter) == number:
            raise Stopped
        return original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "publish", publish_or_fail):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return _capture_explain_output(df, "simple").split("== Initial Plan ==")[0]


def get_optimized_plan(df: DataFrame) -> str:
    return (
        _capture_explain_output(df, "extended")
        .split("== Optimized Logical Plan ==")[1]
        .split("== Physical Plan ==")[0]
    )


def _capture_explain_output(df: DataFrame, mode: str) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and small floating-point differences."""
    left, right = (
        _normalize_types(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(left), _sorted_rows(right), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def _normalize_types(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types, strict=True)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 7) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return left == right
