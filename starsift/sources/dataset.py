"""Access to a directory of review tables stored under their standard names."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import TABLES
from starsift.session import new_scratch_location
from starsift.sources.contents import Contents
from starsift.sources.files import Location
from starsift.sources.table import Table

KEYED_TABLES = ("reviews", "review_sentiment", "review_needs", "review_complaints")


class Dataset:
    """Read-only tables at ``<folder>/<name>.parquet``. Jobs write to the shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return Table(self.spark, self.location(name)).read(TABLES[name])

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def output(self, name: str) -> str:
        """Return a job output location in this run's scratch directory."""
        return f"{self._run_folder}/{name}"

    def working_copy(self, name: str) -> str:
        """Create a writable shallow clone of the named table and return its location."""
        table = Table(self.spark, self.output(name))
        table.publish(
            Contents(
                TABLES[name], {Location(self.spark, self.location(name)).uri: [""]}
            )
        )
        return table.location

    @cached_property
    def _run_folder(self) -> str:
        return new_scratch_location(self.spark, "run")
