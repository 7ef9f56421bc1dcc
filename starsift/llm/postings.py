"""Build hash-bucketed postings that co-locate identical word windows (n-grams) from different documents.

A corpus has about as many windows as words. To avoid one Spark row per window, postings are shuffled as packed
arrays, one row per input chunk and bucket. Hashes are stored raw, while ids and positions are delta-encoded.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from starsift.llm import batches, gaps

POSTINGS_PER_BUCKET = 1_000_000

# A window found in more than this many documents of one chunk is treated as a hot key, since it may occur in an
# arbitrarily large fraction of the corpus.
_CROWD = 3


class WordWindows:
    """Sliding windows of ``width`` words over a chunk of documents, stored in order as parallel arrays.

    With ``pad``, a text with at least one word but fewer than ``width`` is padded to a single window.
    """

    def __init__(
        self, doc_ids: pa.Array, texts: pa.Array, width: int, pad: bool = False
    ):
        words, word_counts = batches.split_words(texts)
        hashes = batches.hash_words(words)
        if pad:
            pad_lengths = np.where(
                word_counts > 0, np.maximum(width - word_counts, 0), 0
            )
            hashes = np.insert(
                hashes, np.repeat(np.cumsum(word_counts), pad_lengths), 0
            )
            word_counts = word_counts + pad_lengths
        window_counts = np.maximum(word_counts - width + 1, 0)
        self.doc_ids = doc_ids.to_numpy()
        self.row = np.repeat(np.arange(len(texts)), window_counts)
        self.position = batches.concat_ranges(0, window_counts)
        self.hash = batches.hash_ngrams(hashes, width)[
            batches.lengths_to_starts(word_counts)[self.row] + self.position
        ]

    @cached_property
    def first_in_piece(self) -> np.ndarray:
        return batches.first_occurrence_indices(self.hash)

    @cached_property
    def first_in_text(self) -> np.ndarray:
        """The index of each window's first occurrence within the same text."""
        first_indices = np.arange(len(self.hash))
        duplicate_indices = np.flatnonzero(
            np.bincount(self.first_in_piece)[self.first_in_piece] > 1
        )
        keys = (
            self.first_in_piece[duplicate_indices] * len(self.doc_ids)
            + self.row[duplicate_indices]
        )
        first_indices[duplicate_indices] = duplicate_indices[
            batches.first_occurrence_indices(keys)
        ]
        return first_indices

    @cached_property
    def distinct(self) -> np.ndarray:
        """The window indices after deduplicating within each text, keeping first occurrences."""
        return np.flatnonzero(self.first_in_text == np.arange(len(self.hash)))

    def postings(
        self, buckets: int, apart: bool = False, **payload: np.ndarray
    ) -> pa.RecordBatch:
        """Return the ``hash``, ``doc_id`` and payload of each text's distinct windows, packed by hash bucket.

        Hot windows are salted to limit skew: their postings go to a bucket chosen by a per-chunk salt, and only the
        first also goes to the unsalted bucket. A posting therefore still shares a bucket with an earlier document
        containing the window, if any, and with some other such document, if any, while a bucket receives at most a
        few postings per chunk and window.
        With ``apart``, salted postings carry the salted hash, so they only match postings from the same chunk.
        """
        first_indices = self.first_in_piece[self.distinct]
        is_hot = np.bincount(first_indices)[first_indices] > _CROWD
        unsalted_indices = self.distinct[~is_hot | (first_indices == self.distinct)]
        salted_indices = self.distinct[is_hot]
        salted_hashes = batches.mix_bits(
            self.hash[salted_indices] + self.doc_ids[:1].view(np.uint64)
        )
        indices = np.concatenate([unsalted_indices, salted_indices])
        bucket_keys = np.concatenate([self.hash[unsalted_indices], salted_hashes])
        columns = {
            "hash": bucket_keys if apart else self.hash[indices],
            "doc_id": self.doc_ids[self.row[indices]],
        }
        columns |= {name: values[indices] for name, values in payload.items()}
        return pack_postings(bucket_keys, buckets, **columns)


def iter_sorted_chunks(
    doc_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the ids and texts of a task's documents in chunks of bounded size, each sorted by id."""
    for batch in doc_batches:
        for chunk_slice in batches.pieces(batch["text"]):
            sorted_chunk = batch[chunk_slice].sort_by("doc_id")
            yield sorted_chunk["doc_id"], sorted_chunk["text"]


def packed_schema(*names: str) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in names)])


def pack_postings(
    hashes: np.ndarray, buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the 64-bit columns and pack their values into one row per non-empty bucket."""
    bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = batches.find_run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    packed = {
        name: (batches.to_binary_array if name == "hash" else gaps.encode)(
            values[order], offsets
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def unpack_postings(bucket: pa.Table, name: str) -> np.ndarray:
    """Decode one packed column into a flat array."""
    packed = bucket[name].combine_chunks()
    return (
        batches.to_byte_buffer(packed)[0].view(np.int64)
        if name == "hash"
        else gaps.decode(packed)
    )
