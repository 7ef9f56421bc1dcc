"""Reports on edits, replies and late-arriving reviews in the message feed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.functions.dates import review_day, review_epoch_seconds
from starsift.operators.joins import skew_aware_join
from starsift.operators.keys import MESSAGE_ORDER, get_latest_messages
from starsift.operators.pairing import aggregate_per_review, aggregate_by
from starsift.operators.quantiles import approx_percentiles
from starsift.operators.sequences import ROWS_PER_CHUNK, OrderedGroups
from starsift.schemas import KEY_COLUMNS, REVIEW_FIELDS

# A message starts a new revision if it changes any of these fields.
REVISION_FIELDS = ("title", "review", "stars", "deleted", "has_response")

_MESSAGE_SORT_KEY = f"struct({', '.join(MESSAGE_ORDER)})"


def preview_merge(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """Dry-run the merge, classifying each review's latest message as insert, update or unchanged."""
    latest = get_latest_messages(messages).selectExpr(
        *KEY_COLUMNS, f"struct({', '.join(REVIEW_FIELDS)}) AS new"
    )
    changed_mask = _bit_mask(f"NOT (new.{name} <=> {name})" for name in REVIEW_FIELDS)
    null_mask = _bit_mask(f"new.{name} IS NULL" for name in REVIEW_FIELDS)
    row_diffs = skew_aware_join(reviews, latest, KEY_COLUMNS, "inner").selectExpr(
        *KEY_COLUMNS, "1L AS stored", f"{changed_mask} AS changed", "0 AS nulls"
    )
    key_diffs = aggregate_by(
        row_diffs.union(latest.selectExpr(*KEY_COLUMNS, "0L", "0", null_mask)),
        KEY_COLUMNS,
        "sum(stored) AS stored_rows",
        "bit_or(changed) AS changed",
        "bit_or(nulls) AS nulls",
    )
    changed_fields_sql = ", ".join(
        f"IF(bit_get(changed, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(REVIEW_FIELDS)
    )
    return key_diffs.selectExpr(
        "market",
        "id",
        "CASE WHEN stored_rows = 0 THEN 'insert' WHEN changed != 0 THEN 'update' ELSE 'unchanged' END AS action",
        "stored_rows",
        f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
        "bit_count(changed & nulls) AS nulled_fields",
    )


def build_edit_history(
    messages: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Build an SCD Type 2 history of each review, with the validity interval and message count per revision."""
    ordered_groups = OrderedGroups(KEY_COLUMNS, MESSAGE_ORDER, rows_per_chunk)
    states = messages.filter("id IS NOT NULL").select(
        *KEY_COLUMNS, *MESSAGE_ORDER, F.struct(*REVISION_FIELDS).alias("state")
    )

    def build_revisions(df: DataFrame) -> DataFrame:
        revision_starts = (
            ordered_groups.with_neighbours(df, "state")
            .filter("NOT (previous <=> state)")
            .select(
                *df.columns,
                F.struct("published_at", "position", "length").alias("opening"),
            )
        )
        return ordered_groups.with_neighbours(revision_starts, "opening").selectExpr(
            "market",
            "id",
            "int(position) AS revision",
            "published_at AS valid_from",
            "following.published_at AS valid_to",
            "state.*",
            "coalesce(following.position, opening.length + 1) - opening.position AS messages",
        )

    return reduce(DataFrame.union, map(build_revisions, ordered_groups.split(states)))


def reply_effect(messages: DataFrame) -> DataFrame:
    """Summarize rating changes per market, from just before the first developer reply to the latest rated message."""
    rated = messages.filter("id IS NOT NULL AND stars IS NOT NULL").selectExpr(
        "*", f"{_MESSAGE_SORT_KEY} AS place"
    )
    replies = aggregate_per_review(
        rated,
        "min(place) FILTER (WHERE has_response) AS first_reply",
        "max_by(stars, place) AS last_stars",
    ).filter("first_reply IS NOT NULL")
    pre_reply_messages = skew_aware_join(rated, replies, KEY_COLUMNS, "inner").filter(
        "place < first_reply"
    )
    return aggregate_by(
        aggregate_per_review(
            pre_reply_messages, "max(last_stars) - max_by(stars, place) AS change"
        ),
        ["market"],
        "count(*) AS replied",
        "count_if(change > 0) AS raised",
        "count_if(change < 0) AS lowered",
        "count_if(change = 0) AS unchanged",
        "double(sum(change)) / count(*) AS mean_change",
    )


def count_lookback_misses(
    reviews: DataFrame,
    messages: DataFrame,
    lookback_days: Sequence[int] = (1, 3, 7, 14, 30),
) -> DataFrame:
    """Count the new and existing reviews in the feed that an incremental load would miss for each lookback window."""
    latest = get_latest_messages(messages.select(*KEY_COLUMNS, *MESSAGE_ORDER, "date"))
    flagged = latest.join(
        aggregate_per_review(reviews, "true AS stored"), KEY_COLUMNS, "left"
    ).withColumn("day", review_day())
    watermarks = reviews.groupBy("market").agg(F.max(review_day()).alias("mark_day"))
    lookback_scenarios = (
        aggregate_by(flagged, ["market", "day", "stored"], "count(*) AS reviews")
        .join(watermarks, "market", "left")
        .withColumn(
            "lookback_days", F.explode(nested_literal(lookback_days, "array<int>"))
        )
        .selectExpr("*", "date_sub(mark_day, lookback_days) AS start_day")
        .selectExpr(
            "*", "start_day IS NOT NULL AND (day IS NULL OR day < start_day) AS missed"
        )
    )
    return aggregate_by(
        lookback_scenarios,
        ["market", "lookback_days", "start_day"],
        "sum(reviews) AS batch_reviews",
        "sum(IF(missed AND stored IS NULL, reviews, 0)) AS missed_new",
        "sum(IF(missed AND stored, reviews, 0)) AS missed_stored",
    )


def estimate_arrival_lag(
    messages: DataFrame,
    reviews: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate per-store percentiles of the lag in seconds between a new review's date and its first message."""
    first_messages = aggregate_per_review(
        messages,
        f"min_by(struct(published_at, date, store), {_MESSAGE_SORT_KEY}) AS first",
    )
    new_reviews = first_messages.join(
        reviews.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_anti"
    ).select("first.*")
    lags = new_reviews.withColumn(
        "lag", F.unix_seconds("published_at") - review_epoch_seconds()
    )
    return approx_percentiles(lags, ["store"], "lag", percentiles).withColumnRenamed(
        "estimate", "lag_seconds"
    )


def _bit_mask(conditions: Iterable[str]) -> str:
    return " | ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
