"""Score toxicity by how much better a text compresses with a toxic Zstandard dictionary than with an ordinary one.

A toxic document is mostly ordinary text, so two dictionaries trained on whole documents differ mainly by noise.
The toxic dictionary is therefore trained only on the discriminative parts of toxic documents, and the ordinary
dictionary's content is appended to it. An ordinary window compresses to the same size with both, and a window that
compresses better with the toxic dictionary is a hit. The minimum byte saving for a hit, and the weights that map
hit count and hit rate to a score, are calibrated on held-out documents.

Before compression, text is lowercased and its words are split into fixed-width slots, so that the compressor
matches whole stems and suffixes instead of arbitrary character sequences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm import batches
from starsift.llm.fitting import (
    base_log_odds,
    fit_ridge,
    sample_labelled_texts,
    probability,
)
from starsift.llm.tables import stored

WINDOW_SLOTS = 16
DICTIONARY_BYTES = 32 * 1024

# A slot is a tag byte plus five bytes of a word; longer words get another slot every two bytes. The tag distinguishes
# the first slot from later ones, links those to the word's prefix, and flags whether the word continues.
_SLOT_LETTERS = 5
_SLOT_BYTES = 1 + _SLOT_LETTERS
_SLOT_STRIDE = 2
_CONTINUATION_FLAG = np.uint64(0x80)
_SEPARATOR_BYTE = 0xFF
_NUM_FOLDS = 4
_MAX_SAVING_PER_SLOT = 4
_MIN_SAVING_CANDIDATES = (1, 2, 3, 4)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Window padding. The prefix always compresses, so no window is stored raw. The suffix fills the last 16 bytes,
# where the compressor does not search for matches.
_LEAD = np.full(24, 0xFE, np.uint8)
_TAIL = np.arange(0xE0, 0xF0, dtype=np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, the minimum byte saving for a hit, and logistic regression weights."""

    ordinary: bytes
    toxic: bytes
    min_saving: int
    weights: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2_000,
    bytes_per_class: int = 4_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id`` and ``label``, where 1 means toxic).

    The training sample holds at most ``rows_per_class`` whole documents and ``bytes_per_class`` of text per label.
    Without toxic examples no window is a hit, and every document scores close to the base rate of label 1.
    """
    sample = sample_labelled_texts(docs, labels, rows_per_class).withColumn(
        "size", F.octet_length("text")
    )
    sample = stored(sample.filter(F.col("size") <= bytes_per_class), "toxicity-sample")
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    )
    within_budget = sample.select("doc_id", cumulative_bytes.alias("so_far")).filter(
        F.col("so_far") <= bytes_per_class
    )
    table = (
        sample.join(F.broadcast(within_budget), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(table["text"].combine_chunks(), table["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the ``windows`` and ``hits`` counts and a 0-1 ``score`` for every row, regardless of its id.

    Requires no shuffle. A text without words has no windows and scores the same as any text without hits.
    """

    def make_scorer():
        compressors = _build_compressor(model.ordinary), _build_compressor(model.toxic)

        def score_batch(texts: pa.Array) -> pa.Array:
            savings, doc_indices = _compute_compression_savings(
                *_encode_slots(texts), *compressors
            )
            windows = np.bincount(doc_indices, minlength=len(texts))
            hits = _hits(savings, doc_indices, len(texts), model.min_saving)
            scores = probability(_build_features(hits, windows) @ model.weights)
            return pa.StructArray.from_arrays(
                [windows, hits, scores], ["windows", "hits", "score"]
            )

        return score_batch

    score_udf = batches.make_text_udf(
        make_scorer, "struct<windows: long, hits: long, score: double>"
    )
    return docs.select("doc_id", score_udf("text").alias("result")).select(
        "doc_id", "result.*"
    )


def _fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    encoded_chunks = [
        _encode_slots(texts[chunk]) for chunk in (slice(0, 0), *batches.pieces(texts))
    ]
    slots, counts = (
        np.concatenate(arrays) for arrays in zip(*encoded_chunks, strict=True)
    )
    doc_indices = np.repeat(np.arange(len(labels)), counts)
    # Deduplicate slots by their surrounding context so that copied text is counted only once.
    context_hashes = batches.hash_ngrams(batches.mix_bits(np.pad(slots, 4)), 9)
    is_first_occurrence = batches.first_occurrence_indices(context_hashes) == np.arange(
        len(slots)
    )

    def train_on_subset(doc_mask: np.ndarray) -> tuple[bytes, bytes]:
        slot_mask = is_first_occurrence & doc_mask[doc_indices]
        return _train_dictionaries(
            slots[slot_mask],
            doc_indices[slot_mask],
            labels[doc_indices[slot_mask]] == 1,
        )

    hits, windows = np.zeros((len(_MIN_SAVING_CANDIDATES), len(labels))), np.zeros(
        len(labels)
    )
    for fold in range(_NUM_FOLDS):
        held_out = np.arange(len(labels)) % _NUM_FOLDS == fold
        savings, window_docs = _compute_compression_savings(
            slots[held_out[doc_indices]],
            counts * held_out,
            *map(_build_compressor, train_on_subset(~held_out)),
        )
        windows += np.bincount(window_docs, minlength=len(labels))
        hits += [
            _hits(savings, window_docs, len(labels), threshold)
            for threshold in _MIN_SAVING_CANDIDATES
        ]

    def calibrate(
        threshold: int, hit_counts: np.ndarray
    ) -> tuple[float, int, tuple[float, ...]]:
        features = _build_features(hit_counts, windows)
        weights = fit_ridge(
            features, labels, np.array([base_log_odds(labels), 0, 0, 0]), strength=0.05
        )
        loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
        return loss, threshold, tuple(weights.tolist())

    _, min_saving, weights = min(map(calibrate, _MIN_SAVING_CANDIDATES, hits))
    return ToxicityModel(
        *train_on_subset(np.ones(len(labels), bool)), min_saving, weights
    )


def _hits(
    savings: np.ndarray, doc_indices: np.ndarray, num_docs: int, min_saving: int
) -> np.ndarray:
    """Count hits per document. A saving above the single-slot maximum counts twice, as it is unlikely to be noise."""
    window_hits = (savings >= min_saving) * (1 + (savings > _MAX_SAVING_PER_SLOT))
    return np.bincount(doc_indices, window_hits, num_docs).astype(np.int64)


def _build_features(hits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, multiple-hit indicator, log hit count and square root of the hit rate."""
    return np.column_stack(
        [np.ones(len(hits)), hits > 1, np.log1p(hits), np.sqrt(hits / (windows + 1))]
    )


def _encode_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all slots, each packed into the low bytes of a 64-bit integer, and the slot count of each text."""
    normalized = pc.binary_join_element_wise(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " "), "", " "
    )
    data, offsets = batches.to_byte_buffer(pc.utf8_lower(normalized))
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T
    )
    slots_per_word = (
        1
        + np.maximum(ends - starts - _SLOT_LETTERS + _SLOT_STRIDE - 1, 0)
        // _SLOT_STRIDE
    )
    slot_indices = batches.concat_ranges(0, slots_per_word)
    slot_offsets = np.repeat(starts, slots_per_word) + _SLOT_STRIDE * slot_indices
    remaining = (np.repeat(ends, slots_per_word) - slot_offsets).astype(np.uint64)
    strided_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    payloads = strided_view[slot_offsets] & (
        (1 << 8 * np.minimum(remaining, _SLOT_LETTERS)) - 1
    )
    prefix_tags = 0x21 + batches.mix_bits(payloads[slot_indices == 0]) % np.uint64(0x5D)
    tags = (
        np.where(slot_indices == 0, 0x20, np.repeat(prefix_tags, slots_per_word))
        | (remaining > _SLOT_LETTERS) * _CONTINUATION_FLAG
    )
    return payloads << 8 | tags, np.diff(np.searchsorted(slot_offsets, offsets))


def _windows(
    slots: np.ndarray, counts: np.ndarray, separators: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of bytes per window and each window's document index. A document's last window is zero-padded."""
    window_counts = -(-counts // WINDOW_SLOTS)
    padded_slots = np.zeros(window_counts.sum() * WINDOW_SLOTS, "<u8")
    padded_slots[
        batches.concat_ranges(
            batches.lengths_to_starts(window_counts) * WINDOW_SLOTS, counts
        )
    ] = slots
    content = padded_slots.view(np.uint8).reshape(-1, WINDOW_SLOTS, 8)[
        :, :, : _SLOT_BYTES + 1
    ]
    content[:, :, _SLOT_BYTES] = separators
    return content.reshape(-1, WINDOW_SLOTS * (_SLOT_BYTES + 1)), np.repeat(
        np.arange(len(counts)), window_counts
    )


def _compute_compression_savings(
    slots: np.ndarray,
    counts: np.ndarray,
    ordinary: zstandard.ZstdCompressor,
    toxic: zstandard.ZstdCompressor,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per window, the bytes saved by the toxic dictionary over the ordinary one, and the document index."""
    # Use a different separator after each slot in a window so that matches cannot cross slot boundaries.
    content, doc_indices = _windows(slots, counts, np.arange(1, WINDOW_SLOTS + 1))
    padded = np.hstack(
        [
            np.tile(_LEAD, (len(doc_indices), 1)),
            content,
            np.tile(_TAIL, (len(doc_indices), 1)),
        ]
    )
    windows = padded.view(f"V{padded.shape[1]}").ravel().tolist()
    sizes = [
        np.fromiter(
            map(len, map(compressor.compress, windows)), np.int64, len(doc_indices)
        )
        for compressor in (ordinary, toxic)
    ]
    return sizes[0] - sizes[1], doc_indices


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_SLOT_BYTES,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=2,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + _TAIL.tobytes(), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _train_dictionaries(
    slots: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> tuple[bytes, bytes]:
    # Slots that differ only in their last byte share a stem, and may be too rare to test individually.
    last_byte_mask = np.uint64(0xFF << 8 * _SLOT_LETTERS)
    stems = np.where(
        slots & last_byte_mask, slots | last_byte_mask | _CONTINUATION_FLAG, slots
    )
    toxic_slots = slots[
        _is_discriminative(slots, doc_indices, is_toxic)
        | _is_discriminative(stems, doc_indices, is_toxic)
    ]
    ordinary_slots = slots[
        ~is_toxic & ~pc.is_in(slots, pa.array(toxic_slots)).to_numpy(False)
    ]
    ordinary_dict = _train_dictionary(
        [
            window.tobytes()
            for window in _windows(
                ordinary_slots, np.array([len(ordinary_slots)]), _SEPARATOR_BYTE
            )[0]
        ]
    )
    samples = [
        slot.to_bytes(_SLOT_BYTES, "little") + bytes([_SEPARATOR_BYTE])
        for slot in toxic_slots.tolist()
    ]
    return ordinary_dict, _train_dictionary(samples) + ordinary_dict


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary on the samples, or concatenate the distinct samples if they fit in ``DICTIONARY_BYTES``."""
    concatenated = b"".join(dict.fromkeys(samples))
    if len(concatenated) <= DICTIONARY_BYTES:
        return concatenated
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=48, d=_SLOT_BYTES, dict_id=1, accel=5
    ).as_bytes()


def _is_discriminative(
    keys: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Flag toxic occurrences of keys found in multiple toxic documents, at 20 or more times their ordinary-text rate.

    The likelihood ratio must also exceed the number of distinct keys, to correct for multiple comparisons.
    """
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(len(keys), bool)
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_keys = len(encoded.dictionary)
    prior = is_toxic.mean()
    n_toxic, n_ordinary = (
        np.bincount(codes[mask], minlength=num_keys) for mask in (is_toxic, ~is_toxic)
    )
    doc_freq = np.bincount(
        np.unique(doc_indices[is_toxic] * num_keys + codes[is_toxic]) % num_keys,
        minlength=num_keys,
    )
    log_ratio = sum(
        n * np.log(np.maximum(n, 1) / (n_toxic + n_ordinary) / p)
        for n, p in ((n_toxic, prior), (n_ordinary, 1 - prior))
    )
    discriminative = (
        (doc_freq > 1)
        & (n_toxic / prior >= 20 * n_ordinary / (1 - prior))
        & (log_ratio > np.log(num_keys))
    )
    return is_toxic & discriminative[codes]
