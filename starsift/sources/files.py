"""Small-file I/O and directory listing on any Hadoop file system configured for the session."""

import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

# Below this size, processing every row is faster than running an extra job to prune the input.
SMALL_BYTES = 10 * 1024 * 1024

_FEW_FILES = 64


class Location:
    """A file or directory, given as a local path or a URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(path)
        self.uri: str = self._root.toString()

    def _below(self, relative_path: str):
        return (
            self._new_path(self._root, relative_path) if relative_path else self._root
        )

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._below(relative_path))

    def is_file(self) -> bool:
        return self._system.isFile(self._root)

    def size(self) -> int:
        return self._system.getFileStatus(self._root).getLen()

    def names(self, pattern: str, last_only: bool = False) -> list[str]:
        """Return the sorted names of the entries under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._below(pattern)) or []
        indexes = range(len(statuses))
        return [
            statuses[index].getPath().getName()
            for index in (indexes[-1:] if last_only else indexes)
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._below(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        ]

    def partitions(self, relative_path: str) -> list[str]:
        """List the partition directories directly under ``relative_path``."""
        return self.matching(f"{relative_path}/*=*".lstrip("/"))

    def relative(self, uris: list[str]) -> list[str]:
        """Convert URIs reported by Spark to paths relative to this location."""
        prefix = self._root.toUri().getPath()
        return [
            unquote(urlsplit(uri).path).removeprefix(prefix).lstrip("/") for uri in uris
        ]

    def read(self, relative_path: str) -> bytes:
        stream = self._system.open(self._below(relative_path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, relative_path: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        target_path = self._below(relative_path)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.uri}/{relative_path} was created by another writer"
            )


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files in the JVM, since copying a long file list to Python takes minutes."""
    return len(rows._jdf.inputFiles())


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a file-backed DataFrame. It uses file sizes and reads no data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def try_get_file_sizes(*dfs: DataFrame) -> list[int] | None:
    """Return the input file sizes, or ``None`` if there are too many files to stat individually."""
    if sum(map(count_input_files, dfs)) > _FEW_FILES:
        return None
    files = {file for df in dfs for file in df.inputFiles()}
    return [Location(dfs[0].sparkSession, unquote(file)).size() for file in files]


def is_small(*dfs: DataFrame) -> bool:
    """Return whether the input files are known to total less than ``SMALL_BYTES``."""
    sizes = try_get_file_sizes(*dfs)
    return bool(sizes) and sum(sizes) < SMALL_BYTES


def distribute_to_executors(spark: SparkSession, location: str) -> Callable[[], str]:
    """Make a directory available locally on executors, and return a function that resolves its path in a task.

    A local path is assumed to be mounted on every node. A remote directory is downloaded once per executor.
    """
    directory = Location(spark, location)
    if not directory.exists():
        raise FileNotFoundError(f"there is nothing at {location}")
    uri = directory.uri
    if uri.startswith("file:"):
        return lambda: uri.removeprefix("file:")
    spark.sparkContext.addFile(uri, recursive=True)
    return lambda: SparkFiles.get(uri.rsplit("/", 1)[1])
