"""Write and read sets of Parquet directories, and identify which ones a change affects."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from starsift.functions.labels import quote_identifier
from starsift.schemas import KEY_COLUMNS
from starsift.session import temporary_tuning_defaults
from starsift.sources.files import Location

DATA_DIR = "_data"

# Hidden partition columns. They are derived at write time, appear only in paths, and are not exposed to readers.
MONTH_PARTITION = "_month"
MARKET_PARTITION = "_market"
DERIVED_PARTITIONS = {
    MONTH_PARTITION: "regexp_substr(date, '^[0-9]{4}-[0-9]{2}')",
    MARKET_PARTITION: "market",
}

Transform = Callable[[DataFrame], DataFrame]


def get_merge_partition_columns(schema: StructType) -> list[str]:
    """Return partition columns that keep merges small: month for reviews (most edits are recent), market for scores."""
    if {"id", "date"} <= set(schema.names):
        return [MONTH_PARTITION]
    is_score_table = {
        column.name for column in schema if column.dataType != DoubleType()
    } == set(KEY_COLUMNS)
    return [MARKET_PARTITION] if is_score_table else []


def with_derived_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(DERIVED_PARTITIONS[name])
            for name in partition_by
            if name in DERIVED_PARTITIONS
        }
    )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by output partition so that each task does not write a small file to every partition.

    A small partition gets one file, and a large one is split across several tasks.
    """
    if not partition_by:
        return df
    return (
        with_derived_partitions(df, partition_by)
        .hint("rebalance", *partition_by)
        .drop(*DERIVED_PARTITIONS)
    )


@dataclass(frozen=True)
class Contents:
    """A manifest of Parquet directories, with their schema and partitioning. A ``None`` schema is inferred on read.

    ``paths`` groups directories by root: ``DATA_DIR`` for table-managed data, or the URI of unversioned Parquet.
    """

    schema: StructType | None = None
    paths: dict[str, list[str]] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @property
    def names_columns(self) -> bool:
        """Whether any data column is stored only in partition paths, which requires a consistent partition layout."""
        return any(name not in DERIVED_PARTITIONS for name in self.partition_by)

    def plus(self, other: "Contents") -> "Contents":
        """Combine the paths of both manifests and merge their schemas, appending new columns from ``other``."""
        fields = {column.name: column for column in self.schema or []}
        for column in other.schema:
            if fields.setdefault(column.name, column).dataType != column.dataType:
                raise ValueError(
                    f"column {column.name} is stored as {fields[column.name].dataType.simpleString()}"
                )
        paths = {
            root: self.paths.get(root, []) + other.paths.get(root, [])
            for root in self.paths | other.paths
        }
        return Contents(
            StructType(list(fields.values())),
            paths,
            other.partition_by or self.partition_by,
        )


def is_from_write(written: Contents) -> Column:
    """Return a predicate matching the rows from the given write in a scan of table-managed data."""
    (write_dir,) = written.paths[DATA_DIR]
    return F.col("_metadata.file_path").contains(f"{write_dir}/")


class DataDirectory:
    """A table's data directory, with one subdirectory per write.

    Files are compressed with ``codec`` unless a codec is set in the session config.
    """

    def __init__(self, spark: SparkSession, location: str, codec: str | None = None):
        self._spark, self._codec = spark, codec
        self.uri = f"{location}/{DATA_DIR}"

    def root_uri(self, root: str) -> str:
        return self.uri if root == DATA_DIR else root

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        metrics: Mapping[str, Column],
    ) -> tuple[Contents, dict[str, int]]:
        """Write rows to a new subdirectory, collecting ``metrics`` during the write."""
        write_dir = f"_write={name}-{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(
            observation, *(metric.alias(alias) for alias, metric in metrics.items())
        )
        codec = df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", self._codec
        )
        with temporary_tuning_defaults(df.sparkSession):
            writer = with_derived_partitions(
                observed_df, partition_by
            ).write.partitionBy(*partition_by)
            writer.parquet(f"{self.uri}/{write_dir}", compression=codec)
        counts = {alias: value or 0 for alias, value in observation.get.items()}
        schema = StructType(
            [
                column
                for column in df.schema.toNullable()
                if column.name not in DERIVED_PARTITIONS
            ]
        )
        return Contents(schema, {DATA_DIR: [write_dir]}, list(partition_by)), counts

    def scan(self, contents: Contents) -> DataFrame:
        """Read the directories in ``contents``. Columns missing from a file are null."""
        scans = self._scans(contents).values()
        if contents.schema is None:
            return reduce(DataFrame.unionByName, scans)
        if not scans:
            return self._spark.range(0).select(
                F.inline(F.array(F.lit(None).cast(contents.schema.toNullable())))
            )
        return reduce(
            DataFrame.union,
            (
                scan.selectExpr(*map(quote_identifier, contents.schema.names))
                for scan in scans
            ),
        )

    def narrowed(
        self, contents: Contents, partition_values: Mapping[str, int]
    ) -> Contents:
        """Prune ``contents`` to the directories that may match ``partition_values``, without listing the others."""
        if DATA_DIR not in contents.paths or not contents.partition_by:
            return contents
        data_dir = Location(self._spark, self.uri)
        candidate_paths = []
        partition_globs = [
            f"{name}={partition_values.get(name, '*')}"
            for name in contents.partition_by
        ]
        for path in contents.paths[DATA_DIR]:
            candidate_paths += (
                [path]
                if "/" in path
                else data_dir.matching("/".join([path, *partition_globs]))
            )
        return replace(contents, paths=contents.paths | {DATA_DIR: candidate_paths})

    def is_divided(self, contents: Contents) -> bool:
        """Return whether the data spans multiple paths or has partition subdirectories."""
        root_path_pairs = [
            (root, path) for root, paths in contents.paths.items() for path in paths
        ]
        return len(root_path_pairs) > 1 or any(
            self._root(root).partitions(path) for root, path in root_path_pairs
        )

    def split(
        self, contents: Contents, row_filter: Transform
    ) -> tuple[Contents, Contents]:
        """Split directories into those with rows matching ``row_filter`` and the rest, reading only required columns."""
        scans = self._scans(contents)
        directory_expr = "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS _folder"
        tagged_scans = (
            scan.selectExpr(
                *map(quote_identifier, contents.schema.names),
                f"{index} AS _root",
                directory_expr,
            )
            for index, scan in enumerate(scans.values())
        )
        matches = (
            row_filter(reduce(DataFrame.union, tagged_scans))
            .select("_root", "_folder")
            .distinct()
            .collect()
        )
        matched_paths, unmatched_paths = {}, {}
        for index, name in enumerate(scans):
            root = self._root(name)
            uris = [uri for root_index, uri in matches if root_index == index]
            matched_paths[name] = (
                [""] * len(uris) if root.is_file() else sorted(root.relative(uris))
            )
            unmatched_paths[name] = list(
                _exclude_paths(root, contents.paths[name], set(matched_paths[name]))
            )
        return replace(contents, paths=matched_paths), replace(
            contents, paths=unmatched_paths
        )

    def _root(self, root: str) -> Location:
        return Location(self._spark, self.root_uri(root))

    def _scans(self, contents: Contents) -> dict[str, DataFrame]:
        return {
            root: self._scan_root(root, contents)
            for root, paths in contents.paths.items()
            if paths
        }

    def _scan_root(self, root: str, contents: Contents) -> DataFrame:
        uri = self.root_uri(root)
        paths = contents.paths[root]
        reader = self._spark.read
        reader = (
            reader.schema(contents.schema)
            if contents.schema
            else reader.option("mergeSchema", True)
        )
        if paths == [""]:
            return reader.parquet(uri)
        # Partition discovery needs the root as basePath. Unversioned Parquet may have partition columns too.
        needs_base_path = contents.names_columns or root != DATA_DIR
        reader = (
            reader.option("basePath", uri)
            if needs_base_path
            else reader.option("recursiveFileLookup", True)
        )
        return reader.parquet(*(f"{uri}/{path}" for path in paths))


def _exclude_paths(
    root: Location, paths: list[str], excluded: set[str]
) -> Iterator[str]:
    """Yield the ``paths`` not in ``excluded``, expanding ancestors of excluded paths into their remaining partitions."""
    for path in paths:
        if path in excluded:
            continue
        if any(
            not path or excluded_path.startswith(f"{path}/")
            for excluded_path in excluded
        ):
            yield from _exclude_paths(root, root.partitions(path), excluded)
        else:
            yield path
