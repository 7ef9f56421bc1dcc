"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite has already deleted
the old data. Each write therefore goes to a new directory under ``_data`` and is committed by a small JSON manifest
under ``_versions``, which lists the table's directories and records the writer's progress. Until the manifest exists,
readers see the previous version. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources.contents import (
    Contents,
    DataDirectory,
    Transform,
    repartition_for_write,
    get_merge_partition_columns,
)
from starsift.sources.files import Location

MAIN = "main"

_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a write so that a restarted ``writer`` can detect that it was already committed."""

    writer: str
    name: str


@dataclass(frozen=True)
class Version:
    """A committed table snapshot, with each writer's latest idempotency key and the write's counts."""

    number: int = 0
    contents: Contents = field(default_factory=Contents)
    progress: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)

    def has_done(self, step: IdempotencyKey | None) -> bool:
        """Return whether ``step`` identifies its writer's latest committed write."""
        return step is not None and self.progress.get(step.writer) == step.name

    def followed_by(
        self,
        contents: Contents,
        counts: Mapping[str, int] | None,
        step: IdempotencyKey | None,
    ) -> "Version":
        progress = {**self.progress, **({step.writer: step.name} if step else {})}
        return Version(self.number + 1, contents, progress, dict(counts or {}))

    def to_json(self) -> bytes:
        return json.dumps(asdict(self), default=StructType.jsonValue).encode()

    @classmethod
    def from_json(cls, payload: bytes) -> "Version":
        manifest = json.loads(payload)
        contents = manifest.pop("contents")
        return cls(
            contents=Contents(StructType.fromJson(contents.pop("schema")), **contents),
            **manifest,
        )


class Table:
    """A versioned table at ``location``. Any unversioned Parquet already there is its initial data.

    With ``market``, the table is scoped to that market: the column is dropped on write and added back on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = MAIN,
        market: str | None = None,
    ):
        if not location:
            raise ValueError("a table needs a location")
        self.spark = spark
        self.name = name
        self.market = market
        self._folder = Location(spark, location)
        self.location = self._folder.uri
        self._data = DataDirectory(spark, self.location)
        self._last_seen = 0

    def side_table(self, name: str) -> "Table":
        """Return an auxiliary table stored at the same location, such as the staging table."""
        return Table(self.spark, self.location, name, self.market)

    @cached_property
    def staging(self) -> "Table":
        """The side table holding the most recently staged batch."""
        return self.side_table("staging")

    @cached_property
    def quarantine(self) -> "Table":
        """The side table holding rejected rows and their rejection reasons."""
        return self.side_table("quarantine")

    def version(self) -> Version:
        """Return the current table version."""
        if version_number := self._last_number():
            return Version.from_json(
                self._folder.read(self._version_file(version_number))
            )
        return (
            Version(contents=Contents(paths={self.location: [""]}))
            if self.shows_plain_files()
            else Version()
        )

    def exists(self) -> bool:
        return self.version() != Version()

    def is_versioned(self) -> bool:
        return self._folder.exists(self._version_file(1))

    def shows_plain_files(self) -> bool:
        """Return whether the location has unversioned Parquet, which external readers still see after later commits."""
        return self.name == MAIN and (
            self._folder.is_file() or bool(self._folder.names("[!_.]*", last_only=True))
        )

    def stored_columns(self) -> list[str]:
        """Return the column names from the stored schema, or infer them from one unversioned Parquet file."""
        return (
            self._existing().schema or self.spark.read.parquet(self.location).schema
        ).names

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table with ``schema``, defaulting to the stored schema. Columns missing from a file are null."""
        return self.scan(self._existing(), schema)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.scan(self.version().contents, schema)

    def row_count(self, schema: StructType) -> int:
        """Count the rows returned by :meth:`read_or_empty`."""
        return self.read_or_empty(schema).count()

    def read_selected(self, row_filter: Transform, schema: StructType) -> DataFrame:
        """Read rows matching ``row_filter``, first scanning only the filter's columns to prune directories."""
        matched, _ = self._split(
            replace(self.version().contents, schema=schema), row_filter
        )
        return row_filter(self.scan(matched))

    def read_folders(self, **partition_values: int) -> DataFrame:
        """Read the rows with the given partition values."""
        df = self.scan(self._data.narrowed(self._existing(), partition_values))
        for name, value in partition_values.items():
            df = df.filter(F.col(name) == value)
        return df

    def scan(self, contents: Contents, schema: StructType | None = None) -> DataFrame:
        """Read the directories in ``contents``, whether or not they are committed."""
        return self._with_market(
            self._stored_rows(replace(contents, schema=schema or contents.schema))
        )

    def ensure(self, schema: StructType, partition_by: Sequence[str] = ()) -> Version:
        """Create an empty table if none exists, and return the current version."""
        empty_contents = Contents(self._as_stored(schema), {}, list(partition_by))
        return self.version() if self.exists() else self.publish(empty_contents)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] | None = None,
        step: IdempotencyKey | None = None,
    ) -> Version:
        """Replace the table's data and schema."""
        current = self.version()
        return self.publish(*self.write(df, partition_by), step, after=current)

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        step: IdempotencyKey | None = None,
    ) -> Version:
        """Append rows unless ``step`` is already committed. ``partition_by`` applies only to a new table."""
        current = self.version()
        if current.has_done(step):
            return current
        partition_columns = (
            current.contents.partition_by if current.number else partition_by
        )
        return self.extend(*self.write(df, partition_columns or None), step)

    def extend(
        self,
        written: Contents,
        counts: Mapping[str, int],
        step: IdempotencyKey | None = None,
    ) -> Version:
        """Like :meth:`append`, for data already written at this location. It is copied only to match partitioning."""
        current = self.version()
        if current.has_done(step):
            return current
        existing = self._described(current.contents)
        if existing.names_columns and list(existing.partition_by) != list(
            written.partition_by
        ):
            written, _ = self.write(self.scan(written), existing.partition_by)
        return self.publish(existing.plus(written), counts, step, after=current)

    def rewrite(
        self,
        row_filter: Transform,
        transform: Transform,
        schema: StructType,
        *,
        counts: Mapping[str, int] | None = None,
        step: IdempotencyKey | None = None,
    ) -> Version:
        """Rewrite the directories with rows matching ``row_filter`` by applying ``transform`` to all their rows.

        Other directories are neither fully read nor rewritten. A table still stored in a single directory is
        rewritten in full, which partitions it. ``schema`` is used if the table does not exist yet.
        """
        current = self.version()
        existing = (
            self._described(current.contents)
            if current != Version()
            else Contents(self._as_stored(schema))
        )
        matched, unmatched = self._split(existing, row_filter)
        df = transform(self.scan(matched))
        written, new_counts = self.write(
            df if existing.partition_by else self.gathered(df), self._layout(df)
        )
        return self.publish(
            unmatched.plus(written),
            {**(counts or {}), **new_counts},
            step,
            after=current,
        )

    def gathered(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Rebalance unclustered rows by ``partition_by``, defaulting to the table's partition columns."""
        return repartition_for_write(
            df, self._layout(df) if partition_by is None else partition_by
        )

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        **metrics: Column,
    ) -> tuple[Contents, dict[str, int]]:
        """Write rows without committing them, collecting ``metrics`` (by default, the row count) during the write.

        By default, a main table is partitioned for merges and a side table is unpartitioned.
        """
        df = df.drop("market") if self.market else df
        if partition_by is None:
            partition_by = self._default_layout(df)
        return self._data.write(
            self.name, df, partition_by, metrics or {"rows_written": F.count("*")}
        )

    def publish(
        self,
        contents: Contents,
        counts: Mapping[str, int] | None = None,
        step: IdempotencyKey | None = None,
        after: Version | None = None,
    ) -> Version:
        """Commit ``contents`` as the next version. Fails if another writer has committed since version ``after``."""
        return self._commit(
            (after or self.version()).followed_by(contents, counts, step)
        )

    def all_writes(self) -> str:
        """Return a glob of all this table's write directories, usable as a stream source if the table is append-only."""
        return f"{self._data.uri}/_write={self.name}-*"

    def _commit(self, version: Version) -> Version:
        self._folder.create(self._version_file(version.number), version.to_json())
        return version

    def _layout(self, df: DataFrame) -> Sequence[str]:
        return self.version().contents.partition_by or self._default_layout(df)

    def _default_layout(self, df: DataFrame) -> Sequence[str]:
        return (
            get_merge_partition_columns(self._as_stored(df.schema))
            if self.name == MAIN
            else ()
        )

    def _stored_rows(self, contents: Contents) -> DataFrame:
        return self._data.scan(contents)

    def _with_market(self, df: DataFrame) -> DataFrame:
        return df.withColumn("market", F.lit(self.market)) if self.market else df

    def _as_stored(self, schema: StructType) -> StructType:
        return StructType(
            [
                column
                for column in schema
                if not (self.market and column.name == "market")
            ]
        )

    def _described(self, contents: Contents) -> Contents:
        """Return ``contents``, inferring its schema from the files if it has none."""
        if contents.schema is None and contents.paths:
            return replace(contents, schema=self._stored_rows(contents).schema)
        return contents

    def _split(
        self, contents: Contents, row_filter: Transform
    ) -> tuple[Contents, Contents]:
        if not self._data.is_divided(contents):
            return contents, replace(contents, paths={})
        return self._data.split(contents, lambda df: row_filter(self._with_market(df)))

    def _version_file(self, version_number: int) -> str:
        return f"{_VERSIONS_DIR}/{self.name}/{version_number:010d}.json"

    def _last_number(self) -> int:
        """Return the latest version number. List once, then probe for newer ones, as long-running streams create many."""
        if not self._last_seen:
            for name in self._folder.names(
                f"{_VERSIONS_DIR}/{self.name}/*.json", last_only=True
            ):
                self._last_seen = int(name.removesuffix(".json"))
        while self._folder.exists(self._version_file(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _existing(self) -> Contents:
        version = self.version()
        if version == Version():
            raise FileNotFoundError(f"there is no {self}")
        return version.contents

    def __str__(self) -> str:
        return f"{self.name} table at {self.location}"
