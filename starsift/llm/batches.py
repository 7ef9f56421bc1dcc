"""Vectorized operations on Arrow and NumPy arrays, for use inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.session import register_pickle_by_value

# Process text in chunks of about this size, since the intermediate arrays are many times larger.
CHUNK_BYTES = 2 * 1024 * 1024


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices that split a batch into chunks. A chunk exceeds ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [
        *find_run_starts(lengths_to_starts(sizes) // chunk_bytes).tolist(),
        len(texts),
    ]
    for start, end in pairwise(boundaries):
        yield slice(start, end)
        release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a text transform that ``transform_factory`` creates once per task. Nulls become empty."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            for chunk in pieces(texts):
                yield transform(texts[chunk].cast(pa.string()).fill_null(""))

    register_pickle_by_value()
    # Mark the UDF nondeterministic so Spark does not run it twice when its result is both filtered and selected.
    return F.arrow_udf(transform_batches, result_type).asNondeterministic()


def lengths_to_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return lengths_to_offsets(lengths)[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_starts(lengths), lengths
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    array = pa.array(values)
    return pc.index_in(array, value_set=array).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer of any element width. The inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return dictionary_hashes[encoded.indices.to_numpy()]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 constants."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` consecutive hashes by repeatedly combining windows at least half as wide."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix_bits(
            hashes[:-step] * np.uint64(3) + hashes[step:] + np.uint64(current_width)
        )
        current_width += step
    return hashes
