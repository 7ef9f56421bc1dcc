"""Join strategies for skewed keys and for joining a small batch to a very large table."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.keys import drop_null_keys
from starsift.schemas import KEY_COLUMNS
from starsift.session import materialize
from starsift.sources.table import Table

PIECE_ROWS = 50_000
MAX_BROADCAST_ROWS = 2_000_000

_MAX_PIECES = 100_000
_SIEVE_WORDS = 2_000_000


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``key`` so that adaptive query execution (AQE) can split a hot key across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle. The output of an aggregation or
    another join on the same key does not. Adding the key's hash to the join key forces that shuffle.
    """
    key_hash = F.xxhash64(*key)
    left = left_df.withColumn("_key_hash", key_hash)
    right = right_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


class KeyPrefilter:
    """Shuffle-free filter for the rows of a large table that may share a key with a batch of ``batch_rows`` rows.

    Up to ``MAX_BROADCAST_ROWS``, it broadcasts the key hashes and has almost no false positives. Larger batches use a
    blocked Bloom filter: each key sets three bits in one of two million 64-bit words. Its false positive rate is about
    1% at ten million keys and a third at fifty million. In both cases the candidates still need an exact join.
    """

    def __init__(
        self, batch: DataFrame, batch_rows: int, key: Sequence[str] = KEY_COLUMNS
    ):
        self.is_sharp = batch_rows <= MAX_BROADCAST_ROWS
        key_hash = F.xxhash64(*key)
        if self.is_sharp:
            filter_df = batch.select(key_hash.alias("_batch_hash"))
            self._matches = key_hash == F.col("_batch_hash")
        else:
            word_index = F.pmod(key_hash, _SIEVE_WORDS)
            mask = _bloom_bit_mask(key_hash)
            filter_df = (
                batch.withColumn("_word", word_index)
                .groupBy("_word")
                .agg(F.bit_or(mask).alias("_bits"))
            )
            self._matches = (word_index == F.col("_word")) & (
                mask.bitwiseAND(F.col("_bits")) == mask
            )
        self._marks = F.broadcast(filter_df)

    def candidates(self, df: DataFrame) -> DataFrame:
        return df.join(self._marks, self._matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self._marks, self._matches, "left_anti")

    def read(self, table: Table, schema: StructType) -> DataFrame:
        """Read a table's candidate rows. When filtering by full key hashes, skip folders with no candidates."""
        if self.is_sharp:
            return table.read_selected(self.candidates, schema)
        return self.candidates(table.read_or_empty(schema))


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask, using the hash's three highest 6-bit groups as bit positions."""
    positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a DataFrame of a few numeric columns if ``row_count`` is small enough; otherwise let Spark decide."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def with_key_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("_key_hash", F.xxhash64(*KEY_COLUMNS))


def count_keys(
    df: DataFrame, sources: Iterable[str | int], *aggregations: Column
) -> DataFrame:
    """Compute row ``counts`` by ``source``, their product ``combinations`` and any ``aggregations`` per ``_key_hash``."""
    counts = [F.count_if(F.col("source") == source) for source in sources]
    combinations = " * ".join(
        f"double(counts[{index}])" for index in range(len(counts))
    )
    key_counts = df.groupBy("_key_hash").agg(
        F.array(*counts).alias("counts"), *aggregations
    )
    return key_counts.withColumn("combinations", F.expr(combinations))


class HotKeys:
    """The keys that :func:`join_on_key` salts in these tables.

    Detection scans all keys, unless the output of :func:`count_keys` is passed as ``counted``. The result can be
    reused across joins while the tables' keys are unchanged. It only affects partitioning, so a join returns
    the same rows even if it is stale.
    """

    def __init__(
        self,
        tables: Sequence[DataFrame],
        piece_rows: int = PIECE_ROWS,
        counted: DataFrame | None = None,
    ):
        self.shares = _hot_keys(tables, piece_rows, counted)


def join_on_key(
    *tables: DataFrame, piece_rows: int = PIECE_ROWS, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join the tables on the review key, shuffling each table once.

    A key that would produce more than ``piece_rows`` rows is salted: its rows in each table are split into
    buckets, and every combination of one bucket per table is joined separately. AQE cannot do this, because
    it splits only the first join of a chain and considers only input size. Rows with duplicate keys must arrive
    in a deterministic order, as they do from files. Passing ``hot_keys`` skips counting the keys.
    """
    hot_keys_df = (hot_keys or HotKeys(tables, piece_rows)).shares
    if hot_keys_df is None:
        return reduce(lambda acc, df: acc.join(df, KEY_COLUMNS), tables)

    def add_salt(index: int, df: DataFrame) -> DataFrame:
        # The salt has one mixed-radix digit per table. A row hashes to its own table's digit and is replicated over the rest.
        radices = [f"coalesce(_shares[{i}], 1)" for i in range(len(tables))]
        lower, higher = (
            f"({' * '.join(['1L', *factors])})"
            for factors in (radices[:index], radices[index + 1 :])
        )
        salt = f"(_copy DIV {lower} * {radices[index]} + pmod(_draw, {radices[index]})) * {lower} + _copy % {lower}"
        hashed_df = df.withColumns(
            {
                "_draw": F.xxhash64(F.monotonically_increasing_id()),
                "_key_hash": F.xxhash64(*KEY_COLUMNS),
            }
        )
        annotated_df = hashed_df.join(hot_keys_df, "_key_hash", "left")
        replicated_df = annotated_df.selectExpr(
            "*", f"explode(sequence(0L, {lower} * {higher} - 1)) AS _copy"
        )
        return replicated_df.selectExpr(
            "* EXCEPT (_draw, _key_hash, _shares, _copy)", f"{salt} AS _salt"
        ).hint("merge")

    salted_dfs = (add_salt(index, df) for index, df in enumerate(tables))
    return reduce(
        lambda acc, df: acc.join(df, [*KEY_COLUMNS, "_salt"]), salted_dfs
    ).drop("_salt")


def _hot_keys(
    tables: Sequence[DataFrame], piece_rows: int, counted: DataFrame | None = None
) -> DataFrame | None:
    """Return each hot key's ``_key_hash`` and salt bucket count per table (``_shares``), or ``None`` if no key is hot.

    Keys are counted by hash to reduce shuffle size. At worst, a hash collision causes unnecessary salting.
    """
    if counted is None:
        hashed_dfs = (with_key_hash(drop_null_keys(df)) for df in tables)
        tagged_dfs = (
            df.select("_key_hash", F.lit(index).alias("source"))
            for index, df in enumerate(hashed_dfs)
        )
        counted = count_keys(reduce(DataFrame.union, tagged_dfs), range(len(tables)))
    # Equal-sized buckets minimize replication. Tables that fit in one bucket stay unsplit, allowing larger buckets elsewhere.
    row_budget = f"greatest({piece_rows}, combinations / {_MAX_PIECES})"
    bucket_sizes = []
    for num_unsplit in range(len(tables)):
        bucket_sizes.append(f"pow({row_budget}, 1 / {len(tables) - num_unsplit})")
        row_budget += f" / sort_array(counts)[{num_unsplit}]"
    bucket_counts = f"transform(counts, held -> ceil(held / array_max(array({', '.join(bucket_sizes)})))) AS _shares"
    hot_keys_df = counted.filter(f"combinations > {piece_rows}").selectExpr(
        "_key_hash", bucket_counts
    )
    observation = Observation()
    # Materialize so that Spark knows this table's size and broadcasts it only if it is small.
    hot_keys_df = materialize(
        hot_keys_df.observe(observation, F.count("*").alias("keys")), "hot-keys"
    )
    return hot_keys_df if observation.get["keys"] else None
