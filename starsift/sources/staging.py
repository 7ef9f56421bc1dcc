"""Staging and quarantine tables stored alongside each target table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starsift.sources.contents import Contents
from starsift.sources.table import IdempotencyKey, Table

# The leading underscores avoid collisions with user-defined score columns.
ERROR = "_error"
RECORD_COLUMN = "_record"
QUARANTINE = StructType(
    [StructField(name, StringType()) for name in ("market", "id", ERROR, RECORD_COLUMN)]
)

NULL_ID = "null_id"


@dataclass(frozen=True)
class Staged:
    """A staged batch: its accepted rows read back from storage, its ``rejects``, and the row counts of both."""

    rows: DataFrame
    contents: Contents
    rejects: Contents
    counts: dict[str, int]

    @property
    def row_count(self) -> int:
        return self.counts["rows_staged"]

    def counting(self, **counts: int) -> "Staged":
        """Return a copy of this batch with additional counts to report."""
        return replace(self, counts={**counts, **self.counts})


def mark_rejects(
    df: DataFrame, error: Column, record_columns: Sequence[str] | None = None
) -> DataFrame:
    """Add each row's rejection reason, if any, and serialize the ``record_columns`` of rejected rows as JSON."""
    record_json = F.to_json(F.struct(*(record_columns or df.columns)))
    return df.withColumn(ERROR, error).withColumn(
        RECORD_COLUMN, F.when(F.col(ERROR).isNotNull(), record_json)
    )


def append_rejects(
    batch_df: DataFrame, rejects_df: DataFrame, error: Column
) -> DataFrame:
    """Mark ``rejects_df`` with ``error`` and union it with the batch. It may have any columns besides the key."""
    return batch_df.unionByName(
        mark_rejects(rejects_df, error).select(*QUARANTINE.names),
        allowMissingColumns=True,
    )


def append_null_id_rejects(batch_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Append the rows of ``source_df`` with a null id to the batch as rejects."""
    return append_rejects(batch_df, source_df.filter("id IS NULL"), F.lit(NULL_ID))


def stage_batch(
    table: Table,
    batch_df: DataFrame,
    keep_rejects: IdempotencyKey | None = None,
    layout: Sequence[str] = (),
    **metrics: Column,
) -> Staged:
    """Overwrite the staging table with a batch's accepted rows, and the quarantine table with its marked rejects.

    A single write populates both, so each row is computed once and lands in exactly one of them, even if it
    comes from a nondeterministic model. With an idempotency key in ``keep_rejects``, as in streaming, rejects are
    appended to the quarantine instead, once per key. Additional ``metrics`` are included in the counts. Pass
    partition columns as ``layout`` if the batch will be published directly as the target table.
    """
    is_rejected = (
        F.col(ERROR).isNotNull() if ERROR in batch_df.columns else F.lit(False)
    )
    written, counts = table.staging.write(
        batch_df.withColumn("_rejected", is_rejected),
        ["_rejected", *layout],
        rows_staged=F.count_if(~is_rejected),
        rows_rejected=F.count_if(is_rejected),
        **metrics,
    )
    schema = StructType(
        [
            column
            for column in written.schema
            if column.name not in (ERROR, RECORD_COLUMN, "_rejected")
        ]
    )
    accepted = _get_partition_contents(
        written, "_rejected=false", schema, counts["rows_staged"]
    )
    rejects = _get_partition_contents(
        written, "_rejected=true", QUARANTINE, counts["rows_rejected"]
    )
    if keep_rejects is None:
        table.quarantine.publish(rejects, counts)
    else:
        table.quarantine.extend(rejects, counts, keep_rejects)
    table.staging.publish(accepted, counts)
    return Staged(table.staging.scan(accepted), accepted, rejects, counts)


def clear_staging_and_quarantine(table: Table) -> None:
    """Truncate the staging and quarantine tables, which may retain text removed from the main table."""
    for side_table in (table.staging, table.quarantine):
        if (contents := side_table.version().contents).paths:
            side_table.publish(Contents(contents.schema))


def _get_partition_contents(
    written: Contents, partition: str, schema: StructType, row_count: int
) -> Contents:
    paths = {
        root: [f"{write_dir}/{partition}" for write_dir in write_dirs]
        for root, write_dirs in written.paths.items()
    }
    return Contents(schema, paths if row_count else {})
