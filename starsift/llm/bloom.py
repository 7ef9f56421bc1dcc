"""A Bloom filter implemented with Spark built-in functions, used to keep most rows of a table out of a shuffle."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import stored

MAX_FILTER_BYTES = 64 * 1024 * 1024

_BITS_PER_KEY = 16
_NUM_HASHES = 3
# All bits for a key fall in one block, stored as a Spark bitmap of 2 ** 15 bits.
_POSITION_BITS = 15
_BLOCK_BITS = 2**_POSITION_BITS


class BloomFilter:
    """Matches every value of ``key`` that occurs in at least ``times`` rows, plus a few false positives.

    A bit is set once that many rows hash to it. The filter is broadcast and never exceeds ``max_bytes``; beyond
    about 30 million keys the false positive rate rises, which costs time but does not affect results.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Column,
        times: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        target_blocks = math.ceil(df.count() * _BITS_PER_KEY / _BLOCK_BITS)
        num_blocks = max(1, min(target_blocks, max_bytes * 8 // _BLOCK_BITS))
        self._hash = F.xxhash64(key).alias("hash")
        self._block = (
            F.shiftrightunsigned("hash", _NUM_HASHES * _POSITION_BITS) % num_blocks
        )
        self._bits = [
            F.pmod(F.shiftright("hash", probe * _POSITION_BITS), _BLOCK_BITS)
            for probe in range(_NUM_HASHES)
        ]

        bits_df = df.select(self._hash).select(
            self._block.alias("block"), F.explode(F.array(self._bits)).alias("bit")
        )
        if times > 1:
            bits_df = (
                bits_df.groupBy("block", "bit").count().filter(F.col("count") >= times)
            )
        self._bitmaps = stored(
            bits_df.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")),
            "bloom",
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        hashed_df = df.select(F.struct("*").alias("row"), self._hash)
        probed_df = hashed_df.join(
            F.broadcast(self._bitmaps), self._block == F.col("block"), "left"
        )
        might_contain = reduce(
            lambda acc, bit: acc & _is_bit_set(bit),
            self._bits,
            F.col("bitmap").isNotNull(),
        )
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            ~might_contain
        ).select("row.*")


def _is_bit_set(bit: Column) -> Column:
    byte = F.substring("bitmap", (F.shiftright(bit, 3) + 1).cast("int"), 1)
    return (
        F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, shuffling only the possible matches."""
    doc_id = F.col("doc_id").cast("long")
    ids_df = stored(excluded.select(doc_id), "unwanted-ids")
    candidates_df, unmatched_df = BloomFilter(ids_df, doc_id).split(docs)
    return unmatched_df.union(
        candidates_df.join(
            ids_df, candidates_df["doc_id"] == ids_df["doc_id"], "left_anti"
        )
    )
