"""Table maintenance jobs: deduplication, redaction, compaction and export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.privacy import REDACTION_RULES, RedactionRule
from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.filters import with_calendar
from starsift.operators.keys import max_row_per_key
from starsift.operators.privacy import redact_and_flag, redact_columns
from starsift.operators.sizes import repartition_small_input
from starsift.schemas import KEY_COLUMNS, REVIEW_FIELDS, REVIEWS
from starsift.sources.catalog import CatalogTable, open_keyed_table, open_table
from starsift.sources.contents import (
    MONTH_PARTITION,
    Contents,
    repartition_for_write,
    get_merge_partition_columns,
    with_derived_partitions,
)
from starsift.sources.staging import (
    clear_staging_and_quarantine,
    stage_batch,
    append_null_id_rejects,
)
from starsift.sources.table import MAIN

WEEK_PARTITION_COLUMNS = ("market", "iso_year", "iso_week")


def deduplicate_reviews(spark: SparkSession, *, reviews: str) -> JobResult:
    """Keep the whole row with the greatest date per review, breaking ties by the greatest remaining fields.

    Rows with a null id are quarantined. The staging table also records each review's row count in ``copies``.
    """
    require_parameters(reviews=reviews)
    table = open_keyed_table(spark, reviews)
    base_version = table.version()
    existing_df = table.read()
    order_columns = ["date", *(name for name in REVIEW_FIELDS if name != "date")]
    deduplicated = max_row_per_key(
        existing_df.filter("id IS NOT NULL"),
        KEY_COLUMNS,
        order_columns,
        copies=F.count("*"),
    )
    staged = stage_batch(
        table,
        repartition_for_write(
            append_null_id_rejects(deduplicated, existing_df), [MONTH_PARTITION]
        ),
        layout=[MONTH_PARTITION],
    )
    contents = Contents(existing_df.schema, staged.contents.paths, [MONTH_PARTITION])
    return log_job_result(
        "deduplicate_reviews",
        table,
        table.publish(contents, staged.counts, after=base_version),
    )


def redact_reviews(
    spark: SparkSession,
    *,
    reviews: str,
    output: str,
    rules: Sequence[RedactionRule] = REDACTION_RULES,
) -> JobResult:
    """Overwrite ``output`` with a PII-redacted copy of the reviews, flagging changed rows as ``redacted``.

    The output must not be the source table or contain plain Parquet files, which would remain readable.
    """
    require_parameters(reviews=reviews, output=output)
    source = open_table(spark, reviews)
    target = open_table(spark, output)
    if target.location == source.location or target.shows_plain_files():
        raise ValueError(
            f"the files that {output} has now would stay readable; redact into a new table"
        )
    redacted = redact_and_flag(
        repartition_small_input(source.read(REVIEWS)), rules=rules
    )
    contents, counts = target.write(
        redacted, (), rows_written=F.count("*"), rows_redacted=F.count_if("redacted")
    )
    return log_job_result("redact_reviews", target, target.publish(contents, counts))


def redact_named_table(
    spark: SparkSession,
    *,
    reviews: str,
    rules: Sequence[RedactionRule] = REDACTION_RULES,
) -> JobResult:
    """Repoint a catalog table of reviews to a PII-redacted copy, and clear its staging and quarantine tables.

    The original text is no longer reachable through the table name or its location. The previous directory is not
    deleted; remove it according to your retention policy.
    """
    require_parameters(reviews=reviews)
    table = open_table(spark, reviews)
    if not isinstance(table, CatalogTable):
        raise ValueError(
            "only a named table can be redacted in place; give an output instead"
        )
    base_version = table.version()
    redacted = redact_columns(repartition_small_input(table.read()), rules=rules)
    clear_staging_and_quarantine(table)
    return log_job_result(
        "redact_named_table",
        table,
        table.publish(*table.write(redacted), after=base_version),
    )


def compact(
    spark: SparkSession, *, location: str, sort_by: Sequence[str] = (), part: str = MAIN
) -> JobResult:
    """Compact the small files left by many small batches into a few evenly sized files.

    Sorting reviews by ``date`` lets day filters skip most files in a month partition.
    ``part`` selects a side table, such as a stream's ``arrivals``; the stream must be stopped during compaction.
    """
    require_parameters(location=location)
    table = open_table(spark, location)
    table = table if part == MAIN else table.side_table(part)
    base_version, df = table.version(), table.read()
    partition_columns = (
        base_version.contents.partition_by or get_merge_partition_columns(df.schema)
    )
    if sort_by:
        # Use the row hash as the last range key so that a skewed value is still split across several partitions.
        df = with_derived_partitions(df, partition_columns)
        order_columns = [*partition_columns, *sort_by]
        df = df.repartitionByRange(
            *order_columns, F.xxhash64(*df.columns)
        ).sortWithinPartitions(*order_columns)
    else:
        df = repartition_for_write(df, partition_columns)
    return log_job_result(
        "compact",
        table,
        table.publish(*table.write(df, partition_columns), after=base_version),
    )


def export_by_week(spark: SparkSession, *, reviews: str, output: str) -> JobResult:
    """Overwrite ``output`` with all reviews, partitioned by market, ISO year and week (null for invalid dates)."""
    require_parameters(reviews=reviews, output=output)
    table = open_table(spark, output)
    df = repartition_for_write(
        with_calendar(open_table(spark, reviews).read(REVIEWS)), WEEK_PARTITION_COLUMNS
    )
    return log_job_result(
        "export_by_week", table, table.replace(df, partition_by=WEEK_PARTITION_COLUMNS)
    )


def read_week(
    spark: SparkSession, export_location: str, iso_year: int, iso_week: int
) -> DataFrame:
    """Read one week of reviews from the partitions written by :func:`export_by_week`."""
    return open_table(spark, export_location).read_folders(
        iso_year=iso_year, iso_week=iso_week
    )
