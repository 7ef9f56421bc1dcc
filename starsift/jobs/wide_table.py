"""Publish the wide table for all countries, as a full rebuild or an incremental refresh."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.jobs.outcome import JobResult, log_job_result, require_parameters
from starsift.operators.joins import HotKeys, KeyPrefilter, join_on_key
from starsift.operators.keys import MESSAGE_ORDER, get_latest_messages
from starsift.operators.merge import MergeSpec
from starsift.operators.wide import (
    Country,
    validate_countries,
    filter_by_countries,
    is_per_country,
    select_wide_columns,
    with_market,
)
from starsift.schemas import (
    COMPLAINT_SCORES,
    KEY_COLUMNS,
    NEED_SCORES,
    REVIEWS,
    SENTIMENT,
    WIDE_REVIEW_COLUMNS,
)
from starsift.sources.catalog import open_table
from starsift.sources.contents import MONTH_PARTITION
from starsift.sources.files import is_small
from starsift.sources.staging import clear_staging_and_quarantine, stage_batch
from starsift.sources.table import IdempotencyKey


@dataclass(frozen=True)
class ReviewTables:
    """The locations of the reviews table and its three score tables."""

    reviews: str
    sentiment: str
    needs: str
    complaints: str

    def __post_init__(self):
        require_parameters(**vars(self))

    def with_schemas(self) -> list[tuple[str, StructType]]:
        """Return the location and schema of each table, reviews first."""
        return list(
            zip(
                vars(self).values(),
                (REVIEWS, SENTIMENT, NEED_SCORES, COMPLAINT_SCORES),
                strict=True,
            )
        )

    def is_per_country(self) -> bool:
        return any(map(is_per_country, vars(self).values()))

    def of(self, country: Country) -> "ReviewTables":
        """Return the tables with any location placeholders resolved for ``country`` (see ``Country.locate``)."""
        return ReviewTables(*map(country.locate, vars(self).values()))

    def read(
        self, spark: SparkSession, countries: Sequence[Country]
    ) -> list[DataFrame]:
        return [
            read_countries(spark, *source, countries) for source in self.with_schemas()
        ]


def read_countries(
    spark: SparkSession, location: str, schema: StructType, countries: Sequence[Country]
) -> DataFrame:
    """Read a table shared by all markets, or union the per-country tables.

    Per-country tables are used if ``location`` has placeholders (see ``Country.locate``). They do not
    need a ``market`` column.
    """
    if not is_per_country(location):
        return open_table(spark, location).read(schema)

    def read_country(country: Country) -> DataFrame:
        df = open_table(spark, country.locate(location)).read(schema)
        market = F.col("market")
        return df.filter(market.isNull() | (market == country.market)).withColumn(
            "market", F.lit(country.market)
        )

    return reduce(DataFrame.unionByName, map(read_country, countries))


def find_hot_keys(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    countries: Sequence[Country],
    messages: DataFrame,
) -> HotKeys:
    """Return ``hot_keys`` valid for builds and refreshes both before and after ``messages`` are merged into the reviews.

    That merge inserts at most one row per key, so each distinct message key counts as one additional review.
    """
    require_parameters(tables=tables, countries=countries, messages=messages)
    validate_countries(countries)
    reviews, *score_tables = tables.read(spark, countries)
    return HotKeys(
        [
            reviews.select(*KEY_COLUMNS).union(
                messages.select(*KEY_COLUMNS).distinct()
            ),
            *score_tables,
        ]
    )


def build_wide_table(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    countries: Sequence[Country],
    output: str,
    step: IdempotencyKey | None = None,
    hot_keys: HotKeys | None = None,
) -> JobResult:
    """Overwrite the table at ``output`` with all fully scored reviews of the ``countries``.

    The output is partitioned by country and, unless the sources are small, by month to limit what a refresh rewrites.
    """
    require_parameters(tables=tables, countries=countries, output=output)
    validate_countries(countries)
    table = open_table(spark, output)
    sources = tables.read(spark, countries)
    partition_columns = (
        ["country"] if is_small(*sources) else ["country", MONTH_PARTITION]
    )
    wide_df = table.gathered(
        select_wide_columns(join_on_key(*sources, hot_keys=hot_keys), countries),
        partition_columns,
    )
    version = table.replace(wide_df, partition_by=partition_columns, step=step)
    clear_staging_and_quarantine(table)
    return log_job_result("build_wide_table", table, version)


def refresh_wide_table(
    spark: SparkSession,
    *,
    tables: ReviewTables,
    countries: Sequence[Country],
    messages: DataFrame,
    output: str,
    hot_keys: HotKeys | None = None,
) -> JobResult:
    """Incrementally merge each review's latest message into the published wide table.

    Existing reviews are updated from the message and keep their scores. Unmatched reviews are joined to the score
    tables and inserted if present in all three. Only partitions containing a changed review are rewritten.
    """
    require_parameters(
        tables=tables, countries=countries, messages=messages, output=output
    )
    validate_countries(countries)
    table = open_table(spark, output)
    if not table.exists():
        raise FileNotFoundError(
            f"there is no wide table at {output} to refresh; build it first"
        )
    latest_messages = get_latest_messages(
        messages.select("market", *WIDE_REVIEW_COLUMNS, *MESSAGE_ORDER)
    )
    staged = stage_batch(
        table,
        filter_by_countries(latest_messages, countries).select(
            "country", *WIDE_REVIEW_COLUMNS
        ),
    )
    prefilter = KeyPrefilter(with_market(staged.rows, countries), staged.row_count)
    score_tables = [
        prefilter.candidates(scores) for scores in tables.read(spark, countries)[1:]
    ]

    def with_scores(unmatched_df: DataFrame) -> DataFrame:
        joined = join_on_key(
            with_market(unmatched_df, countries), *score_tables, hot_keys=hot_keys
        )
        return select_wide_columns(joined, countries)

    return log_job_result(
        "refresh_wide_table",
        table,
        MergeSpec(("id", "country"), complete=with_scores).into(table, staged),
    )
