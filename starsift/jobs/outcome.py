"""Parameter validation and result reporting shared by all jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starsift.sources.table import Table, Version

log = logging.getLogger("starsift")


@dataclass(frozen=True)
class JobResult:
    """The table version that a job published."""

    table: Table
    version: Version

    @property
    def counts(self) -> dict[str, int]:
        return self.version.counts

    def rows(self, schema: StructType | None = None) -> DataFrame:
        """Read the published table version."""
        return self.table.scan(self.version.contents, schema)


def log_job_result(job_name: str, table: Table, version: Version) -> JobResult:
    """Log a finished job's counts and return its result."""
    log.info(
        "%s published version %d of the %s: %s",
        job_name,
        version.number,
        table,
        version.counts,
    )
    return JobResult(table, version)


def require_parameters(**parameters: object) -> None:
    """Raise ``ValueError`` for ``None`` or empty-string parameters, before a job reads or writes anything."""
    missing = [
        name
        for name, value in parameters.items()
        if value is None or (isinstance(value, str) and not value)
    ]
    if missing:
        raise ValueError(f"missing parameters: {', '.join(missing)}")
