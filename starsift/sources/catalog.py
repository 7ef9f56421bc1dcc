"""Open tables by location or by name in the session catalog."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import quote_identifier
from starsift.sources.contents import (
    DATA_DIR,
    DERIVED_PARTITIONS,
    Contents,
    DataDirectory,
    Transform,
)
from starsift.sources.files import Location
from starsift.sources.table import MAIN, Table, Version

CATALOG_PREFIX = "table:"

_STATE_FILE = "_version.json"


def open_table(spark: SparkSession, location: str, market: str | None = None) -> Table:
    """Open the table at a path or URI, or the catalog table given as ``table:database.name``."""
    if str(location).startswith(CATALOG_PREFIX):
        return CatalogTable(spark, location.removeprefix(CATALOG_PREFIX), market)
    return Table(spark, location, market=market)


def open_keyed_table(
    spark: SparkSession, location: str, market: str | None = None
) -> Table:
    """Open a table of reviews or scores. The market must come from either a column or ``market``, but not both."""
    table = open_table(spark, location, market)
    if table.exists() and ("market" in table.stored_columns()) == bool(market):
        reason = (
            "is shared by all markets"
            if market
            else "has no market column; say which market it belongs to"
        )
        raise ValueError(f"the {table} {reason}")
    return table


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog database whose tables are stored under ``location``."""
    spark.sql(
        f"CREATE DATABASE {quote_identifier(name)} LOCATION {_quote_sql_string(location)}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Table):
    """A catalog table that any SQL client can query. Can also read any existing catalog table or view.

    A committed table is a single plain Parquet directory, so every change is a full rewrite. The directory also
    stores the writer's progress, so updating the table location commits both. Side tables are not registered
    in the catalog.
    """

    def __init__(self, spark: SparkSession, name: str, market: str | None = None):
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(
                f"a table's name must be name or database.name, got {name!r}"
            )
        database, _, table_name = name.lower().rpartition(".")
        database = database or spark.catalog.currentDatabase()
        if not spark.catalog.databaseExists(database):
            raise FileNotFoundError(f"there is no database named {database}")
        self._identifier = (
            f"{quote_identifier(database)}.{quote_identifier(table_name)}"
        )
        super().__init__(
            spark,
            f"{spark.catalog.getDatabase(database).locationUri}/{table_name}.starsift",
            market=market,
        )
        # Every change leaves another full copy on disk, so use a codec that compresses better than Spark's default.
        self._data = DataDirectory(spark, self.location, codec="zstd")

    def version(self) -> Version:
        if not self.spark.catalog.tableExists(self._identifier):
            return Version()
        data_uri = self._details().get("Location")
        if data_uri and (location := Location(self.spark, data_uri)).uri.startswith(
            self._data.uri
        ):
            return Version.from_json(location.read(_STATE_FILE))
        return Version(contents=Contents(paths={CATALOG_PREFIX: [""]}))

    def shows_plain_files(self) -> bool:
        return False

    def stored_columns(self) -> list[str]:
        return self.spark.table(self._identifier).columns

    def gathered(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``df`` unchanged. The output is always unpartitioned, so no shuffle is needed."""
        return df

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        **metrics: Column,
    ) -> tuple[Contents, dict[str, int]]:
        return super().write(df.drop(*DERIVED_PARTITIONS), (), **metrics)

    def _layout(self, df: DataFrame) -> Sequence[str]:
        return ()

    def _stored_rows(self, contents: Contents) -> DataFrame:
        if not contents.paths.get(CATALOG_PREFIX):
            return self._data.scan(contents)
        df = self.spark.table(self._identifier)
        if contents.schema is None:
            return df
        columns = {name.lower(): F.col(quote_identifier(name)) for name in df.columns}
        projection = (
            columns.get(c.name.lower(), F.lit(None)).cast(c.dataType).alias(c.name)
            for c in contents.schema
        )
        return df.select(*projection).union(
            self._data.scan(
                replace(contents, paths=contents.paths | {CATALOG_PREFIX: []})
            )
        )

    def _split(
        self, contents: Contents, select: Transform
    ) -> tuple[Contents, Contents]:
        return contents, replace(contents, paths={})

    def _commit(self, version: Version) -> Version:
        current_version = self.version()
        metadata = self._details() if current_version != Version() else {}
        if metadata and (
            metadata.get("Provider", "").lower() != "parquet"
            or "# Partition Information" in metadata
        ):
            raise ValueError(
                f"the {self} is not an unpartitioned Parquet table, so it cannot be replaced"
            )
        if version.number != current_version.number + 1:
            raise FileExistsError(f"the {self} was changed by another writer")
        contents = self._as_new_folder(version.contents)
        version = replace(version, contents=contents)
        data_uri = f"{self._data.uri}/{contents.paths[DATA_DIR][0]}"
        Location(self.spark, data_uri).create(_STATE_FILE, version.to_json())

        if current_version.contents.schema == contents.schema:
            self._move_to(data_uri)
            return version
        # The catalog cannot change the schema atomically. Repoint a managed table first, or DROP would delete its files.
        if metadata.get("Type") == "MANAGED":
            self._move_to(f"{self.location}/unused-{uuid.uuid4().hex}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._identifier}")
        self.spark.catalog.createTable(
            self._identifier, data_uri, "parquet", contents.schema
        )
        return version

    def _as_new_folder(self, contents: Contents) -> Contents:
        """Return ``contents`` as a single uncommitted directory, rewriting the data if necessary."""
        directories = [path for paths in contents.paths.values() for path in paths]
        is_single_main_write = len(directories) == 1 and directories[0].startswith(
            f"_write={MAIN}-"
        )
        if is_single_main_write and not self._folder.exists(
            f"{DATA_DIR}/{directories[0]}/{_STATE_FILE}"
        ):
            return contents
        return self.write(self.scan(contents))[0]

    def _move_to(self, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._identifier} SET LOCATION {_quote_sql_string(location)}"
        )

    def _details(self) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def __str__(self) -> str:
        return f"table named {self._identifier}"
