"""Operators for raw API pages: summarize pagination, select records to load, and report validation errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import review_day
from starsift.operators.joins import broadcast_if_small, skew_aware_join
from starsift.operators.keys import max_row_per_key, drop_null_keys
from starsift.schemas import KEY_COLUMNS, REVIEWS
from starsift.sources.pages import FAILED, MALFORMED, OK, explode_pages, parse_pages
from starsift.sources.staging import NULL_ID

# Deduplication order: the record that sorts last by these columns is the latest version of a review.
RECORD_ORDER = ("date", "fetched_at", "fetch_id", "page", "pos")

# Page numbers are 32-bit, so this bounds both the pages per block and the blocks per fetch.
_PAGES_PER_BLOCK = 1 << 16


def summarize_fetches(
    pages: DataFrame, pages_per_block: int = _PAGES_PER_BLOCK
) -> DataFrame:
    """Return one row per fetch, counting pages and records from page 1 until a page is missing or not OK.

    ``pages`` must have ``state`` and ``record_count`` columns. Duplicate pages use their maximum count. Windows
    run within blocks of page numbers and then across blocks, so no single task processes all of a long fetch.
    """
    distinct_pages = pages.groupBy(
        "fetch_id", "page", "market", "product_id", "state"
    ).agg(F.max("record_count").alias("record_count"))
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_ok_count = f"count_if(state = '{OK}') OVER (PARTITION BY fetch_id, block ORDER BY page {frame})"
    blocks = (
        distinct_pages.selectExpr(
            "*", f"floor((page - 1L) / {pages_per_block}) AS block"
        )
        .selectExpr(
            "*",
            f"page >= 1 AND {prior_ok_count} = page - 1L - block * {pages_per_block} AS reached",
        )
        .groupBy("fetch_id", "block")
        .agg(
            F.expr("min(struct(page, market, product_id)) AS lowest"),
            F.expr("count_if(page >= 1) AS landed"),
            F.expr(f"count_if(reached AND state = '{OK}') AS pages"),
            F.expr(
                f"sum(record_count) FILTER (WHERE reached AND state = '{OK}') AS records"
            ),
            F.expr(f"max(state) FILTER (WHERE reached AND state != '{OK}') AS stop"),
        )
    )
    prior_pages_read = (
        f"coalesce(sum(pages) OVER (PARTITION BY fetch_id ORDER BY block {frame}), 0)"
    )
    return (
        blocks.selectExpr(
            "*", f"{prior_pages_read} = block * {pages_per_block} AS reached"
        )
        .groupBy("fetch_id")
        .agg(
            F.expr("min(lowest) AS lowest"),
            F.expr("sum(landed) AS landed"),
            F.expr("sum(IF(reached, pages, 0)) AS pages_read"),
            F.expr("coalesce(sum(records) FILTER (WHERE reached), 0) AS records_read"),
            F.expr("max(stop) FILTER (WHERE reached) AS stop"),
        )
        .selectExpr(
            "fetch_id",
            "lowest.market",
            "lowest.product_id",
            "pages_read",
            "records_read",
            "coalesce(stop, 'missing') AS stop_reason",
            "landed - pages_read - IF(stop IS NULL, 0, 1) AS pages_skipped",
        )
    )


def filter_loadable_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pages that :func:`summarize_fetches` counts as read."""
    joined = skew_aware_join(
        pages, fetches.select("fetch_id", "pages_read"), ["fetch_id"], "inner"
    )
    return joined.filter("page BETWEEN 1 AND pages_read").drop("pages_read")


def filter_loadable_records(
    exploded_pages: DataFrame, fetches: DataFrame, pages_skipped: int
) -> DataFrame:
    """Return the records from pages that :func:`summarize_fetches` counts as read.

    Only fetches with skipped pages are joined; ``pages_skipped`` is an upper bound on their number.
    """
    partial_fetches = broadcast_if_small(
        fetches.filter("pages_skipped > 0").select("fetch_id", "pages_read"),
        pages_skipped,
    )
    joined = exploded_pages.filter("pos IS NOT NULL AND page >= 1").join(
        partial_fetches, "fetch_id", "left"
    )
    return joined.filter("pages_read IS NULL OR page <= pages_read").drop("pages_read")


def prepare_load_rows(pages: DataFrame, keep_raw: bool = True) -> DataFrame:
    """Explode pages into rows with the page's ``record_count``. Only null-id rows keep ``raw``, for quarantine."""
    parsed_pages = parse_pages(pages).withColumn(
        "record_count", F.array_size("records")
    )
    exploded_pages = explode_pages(parsed_pages).drop("status", "exact_stars")
    return exploded_pages.withColumn(
        "raw", F.when(F.col("id").isNull() & keep_raw, F.col("raw"))
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per review, with the reviews table columns followed by the rest of ``RECORD_ORDER``."""
    return max_row_per_key(
        drop_null_keys(records).select(*dict.fromkeys([*REVIEWS.names, *RECORD_ORDER])),
        KEY_COLUMNS,
        RECORD_ORDER,
    )


def faults(exploded_pages: DataFrame) -> DataFrame:
    """Return one row per page or record validation error, with the ``raw`` body or record."""
    is_record = F.col("pos").isNotNull()
    reasons = F.array(
        F.when(F.col("state").isin(FAILED, MALFORMED), F.col("state")),
        F.when(is_record & F.col("id").isNull(), NULL_ID),
        F.when(is_record & review_day().isNull(), "invalid_date"),
        F.when(
            is_record & F.expr("(exact_stars BETWEEN 1 AND 5) IS NOT TRUE"),
            "invalid_stars",
        ),
    )
    reason = F.explode(F.array_compact(reasons)).alias("reason")
    return exploded_pages.select(
        "fetch_id", "page", "pos", reason, "market", "id", "raw"
    )
