"""Upsert and delete rows by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import quote_identifier
from starsift.operators.joins import KeyPrefilter
from starsift.schemas import KEY_COLUMNS
from starsift.sources.contents import Transform
from starsift.sources.files import is_small
from starsift.sources.staging import Staged
from starsift.sources.table import IdempotencyKey, Table, Version

# Broadcasts are collected on the driver and accumulate across a job's tables, so a batch with more keys is shuffled.
_FEW_KEYS = 10_000


@dataclass(frozen=True)
class MergeSpec:
    """Rules for upserting a batch with one row per ``key`` into stored rows.

    Batch values, including nulls, overwrite every stored row with the same key. Stored-only columns are
    preserved, and batch-only columns are added. With ``newer_by``, a stored row is updated only if the batch
    row is greater than or equal to it in those columns. ``complete`` transforms unmatched batch rows before
    they are inserted. Null keys match each other only if ``null_safe`` is set.
    """

    key: Sequence[str] = tuple(KEY_COLUMNS)
    newer_by: Sequence[str] = ()
    null_safe: bool = False
    complete: Transform | None = None

    def apply(
        self, stored: DataFrame, batch: DataFrame, *, most_match: bool = False
    ) -> DataFrame:
        """Return the result of merging ``batch`` into ``stored``.

        Uses a left join plus an anti join instead of a full outer join. With a left join Spark can broadcast a
        small batch and split a hot stored key; with a full outer join it can do neither.
        ``most_match`` hints that most stored rows match a batch key. It changes the plan, not the result.
        """
        new_fields = [
            field for field in batch.schema if field.name not in stored.columns
        ]
        stored = stored.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in new_fields}
        )
        update_condition = (
            "batch._matched"
            if self.null_safe
            else f"batch.{quote_identifier(self.key[0])} IS NOT NULL"
        )
        if self.newer_by:
            new, old = (
                ", ".join(f"{side}.{quote_identifier(name)}" for name in self.newer_by)
                for side in ("batch", "stored")
            )
            update_condition += f" AND struct({new}) >= struct({old})"

        def build_merge_expr(name: str) -> str:
            column = quote_identifier(name)
            if name in self.key or name not in batch.columns:
                return f"stored.{column}"
            return (
                f"IF({update_condition}, batch.{column}, stored.{column}) AS {column}"
            )

        flagged_batch = batch.selectExpr("*", "true AS _matched").alias("batch")
        updated = (
            stored.alias("stored")
            .join(flagged_batch, self._same_key(), "left")
            .selectExpr(*map(build_merge_expr, stored.columns))
        )
        unmatched = self._unmatched(stored.select(*self.key), batch, most_match)
        return updated.unionByName(
            self.complete(unmatched) if self.complete else unmatched,
            allowMissingColumns=True,
        )

    def into(
        self,
        table: Table,
        batch: Staged,
        step: IdempotencyKey | None = None,
        *,
        is_bulk: bool = False,
    ) -> Version:
        """Merge a staged batch into a table, rewriting only the folders that contain one of its keys.

        Non-matching rows in those folders are shuffled only if they are ``KeyPrefilter`` false positives. Prefiltering
        is not worthwhile for a batch with at least half as many rows as the table, such as a full rescore. Callers
        that know this in advance can pass ``is_bulk`` to skip counting the table.
        """
        if not batch.row_count:
            return table.extend(batch.contents, batch.counts, step)
        has_few_keys = not is_bulk and batch.row_count <= _FEW_KEYS
        is_bulk = is_bulk or (
            not has_few_keys
            and 2 * batch.row_count >= table.row_count(batch.contents.schema)
        )
        batch_df = batch.rows if has_few_keys else batch.rows.hint("merge")
        prefilter = KeyPrefilter(batch.rows, batch.row_count, self.key)

        def select_affected(stored: DataFrame) -> DataFrame:
            if is_bulk:
                return self._matched(stored, batch_df)
            candidates = prefilter.candidates(stored)
            return (
                candidates
                if prefilter.is_sharp
                else self._matched(candidates, batch_df)
            )

        def merge_batch(stored: DataFrame) -> DataFrame:
            if has_few_keys and is_small(batch_df):
                return self.apply(stored, batch_df)
            if is_bulk:
                return table.gathered(self.apply(stored, batch_df, most_match=True))
            merged_df = table.gathered(
                self.apply(prefilter.candidates(stored), batch_df, most_match=True)
            )
            return prefilter.others(stored).unionByName(
                merged_df, allowMissingColumns=True
            )

        return table.rewrite(
            select_affected,
            merge_batch,
            batch.contents.schema,
            counts=batch.counts,
            step=step,
        )

    def _matched(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        return stored.alias("stored").join(
            batch.select(*self.key).alias("batch"), self._same_key(), "left_semi"
        )

    def _unmatched(
        self, stored_keys: DataFrame, batch: DataFrame, most_match: bool
    ) -> DataFrame:
        def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
            return df.alias("batch").join(
                keys.distinct().alias("stored"), self._same_key(), "left_anti"
            )

        if not most_match:
            return anti_join(batch, self._matched(stored_keys, batch))
        # The left join shuffles only the rows that can match. Applying the same filter here reuses that shuffle.
        key_not_null = " AND ".join(
            f"{quote_identifier(name)} IS NOT NULL" for name in self.key
        )
        can_match = F.lit(self.null_safe) | F.expr(key_not_null)
        return anti_join(batch.filter(can_match), stored_keys).unionByName(
            batch.filter(~can_match)
        )

    def _same_key(self) -> Column:
        operator = "<=>" if self.null_safe else "="
        return F.expr(
            " AND ".join(
                f"stored.{quote_identifier(name)} {operator} batch.{quote_identifier(name)}"
                for name in self.key
            )
        )


def delete_by_keys(table: Table, keys: DataFrame, key_count: int) -> Version:
    """Delete the rows that match ``keys`` on all of its columns. The table is unchanged if no rows match."""
    prefilter = KeyPrefilter(keys, key_count, keys.columns)

    def select_matching(stored: DataFrame) -> DataFrame:
        return prefilter.candidates(stored).join(keys, keys.columns, "left_semi")

    def drop_matching(stored: DataFrame) -> DataFrame:
        return prefilter.others(stored).unionByName(
            prefilter.candidates(stored).join(keys, keys.columns, "left_anti")
        )

    num_removed = select_matching(table.read()).count()
    return (
        table.rewrite(
            select_matching,
            drop_matching,
            keys.schema,
            counts={"rows_removed": num_removed},
        )
        if num_removed
        else table.version()
    )


def upsert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Upsert ``batch`` into ``stored``. Raises ``ValueError`` on duplicate batch keys, as the result would be ambiguous."""
    duplicate_key = (
        batch.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(*key)
        .first()
    )
    if duplicate_key is not None:
        raise ValueError(f"the batch repeats the key {duplicate_key.asDict()}")
    return MergeSpec(key).apply(stored, batch)
