"""Remove passages that duplicate an earlier document, using sharded Aho-Corasick automata.

1. Word window hashes are shuffled into buckets to find an earlier source document for every repeated window.
2. Consecutive windows with the same source are merged into passages, which are extracted from the source text.
3. Documents are hash-partitioned into shards. Each shard compiles its documents' candidate passages into
   automata and scans all its documents with them to locate every occurrence.

Each document is matched against only one shard's automata, so the work scales linearly with the corpus. Hashes only
generate candidates: a word is removed only after an automaton confirms an exact match.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import batches, postings
from starsift.llm.bloom import BloomFilter
from starsift.llm.columns import WORD_PATTERN, let
from starsift.llm.tables import choose_group_count, deduplicate_by_doc_id, stored
from starsift.session import register_pickle_by_value

SHARD_BYTES = 2 * 1024 * 1024
AUTOMATON_WORDS = 250_000

_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
# Longer passages are split because an automaton frees its nodes recursively.
_PASSAGE_WINDOWS = 1024
_BYTES_PER_WORD = 6
_LETTERS_PER_WORD = 3


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (zero-based word
    positions, end exclusive) and ``text``, the remaining words joined by single spaces. Matching uses the original
    input and ignores repeats within a document. A text without words is returned empty. Duplicate ids are
    deduplicated by keeping the maximum text, and rows with a null id are dropped.
    """
    if window_words < 1:
        raise ValueError("a window must have a word")
    register_pickle_by_value()
    spark = docs.sparkSession
    texts = deduplicate_by_doc_id(docs)
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = choose_group_count(
        spark, corpus_bytes, postings.POSTINGS_PER_BUCKET * _BYTES_PER_WORD
    )
    shard = F.pmod(
        F.xxhash64("doc_id"), choose_group_count(spark, corpus_bytes, SHARD_BYTES)
    ).alias("shard")

    candidates = _find_candidate_spans(texts, window_words, buckets).select(
        shard, "source", "start", "words"
    )
    candidates = stored(candidates.distinct(), "suspected-passages")
    passages = candidates.join(
        _extract_passages(texts, candidates), ["source", "start", "words"]
    )
    by_shard = passages.select("shard", "source", "passage").groupBy("shard")
    return (
        texts.select(shard, "doc_id", "text")
        .groupBy("shard")
        .cogroup(by_shard)
        .applyInArrow(_remove_shard_passages, _RESULT)
    )


def _find_candidate_spans(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Find spans of earlier documents (``source``, ``start``, ``words``) covering each ``doc_id``'s duplicated text."""

    def find_sources(bucket: pa.Table) -> pa.Table:
        hashes = postings.unpack_postings(bucket, "hash")
        doc_ids = postings.unpack_postings(bucket, "doc_id")
        order = np.argsort(doc_ids, kind="stable")
        doc_ids = doc_ids[order]
        places = postings.unpack_postings(bucket, "place")[order]
        first = batches.first_occurrence_indices(hashes[order])
        batches.release_memory()
        duplicates = np.flatnonzero(doc_ids[first] < doc_ids)
        matches = {"doc_id": doc_ids[duplicates], "place": places[duplicates]}
        matches |= {
            "source": doc_ids[first[duplicates]],
            "start": places[first[duplicates]] >> 1,
        }
        return pa.table(
            postings.pack_postings(
                batches.mix_bits(matches["doc_id"]), buckets, **matches
            )
        )

    def merge_windows(bucket: pa.Table) -> pa.Table:
        doc_ids = postings.unpack_postings(bucket, "doc_id")
        sources = postings.unpack_postings(bucket, "source")
        places = postings.unpack_postings(bucket, "place")
        starts = postings.unpack_postings(bucket, "start")
        order = np.lexsort((places, sources, doc_ids))
        doc_ids = doc_ids[order]
        sources = sources[order]
        places = places[order]
        starts = starts[order]
        indices = np.arange(len(order))
        run_starts = batches.find_run_starts(
            doc_ids,
            sources,
            (places >> 1) - indices,
            starts - indices,
            np.cumsum(places & 1),
            starts // _PASSAGE_WINDOWS,
        )
        lengths = np.diff(run_starts, append=len(order)) + width - 1
        return pa.table(
            {
                "doc_id": doc_ids[run_starts],
                "source": sources[run_starts],
                "start": starts[run_starts],
                "words": lengths,
            }
        )

    emit_postings = partial(_emit_window_postings, width=width, buckets=buckets)
    return (
        texts.mapInArrow(
            emit_postings, postings.packed_schema("hash", "doc_id", "place")
        )
        .groupBy("bucket")
        .applyInArrow(
            find_sources, postings.packed_schema("doc_id", "place", "source", "start")
        )
        .groupBy("bucket")
        .applyInArrow(merge_windows, "doc_id long, source long, start long, words long")
    )


def _emit_window_postings(
    docs: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit postings for each document's distinct windows. ``place`` is ``2 * position``, plus 1 at a passage boundary.

    A document may repeat only part of one of its own earlier spans. Passages are split at both ends of that part,
    so the repeat, which emits no postings, also consists of whole passages.
    """
    for doc_ids, texts in postings.iter_sorted_chunks(docs):
        windows = postings.WordWindows(doc_ids, texts, width)
        first = windows.first_in_text
        run_starts = batches.find_run_starts(first - np.arange(len(first)))
        boundaries = np.zeros(len(first) + 1, np.int64)
        boundaries[first[run_starts]] = boundaries[first[run_starts - 1] + 1] = 1
        yield windows.postings(
            buckets, apart=True, place=2 * windows.position + boundaries[:-1]
        )


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each distinct span with its ``passage`` text. Only sources are shuffled, and each is tokenized once."""

    def slice_passages(words: Column) -> Column:
        def with_passage(span: Column) -> Column:
            span_words = F.slice(
                words, (span["start"] + 1).cast("int"), span["words"].cast("int")
            )
            return span.withField("passage", F.array_join(span_words, " "))

        return F.transform("spans", with_passage)

    by_source = spans.groupBy(F.col("source").alias("doc_id"))
    source_spans = stored(
        by_source.agg(F.collect_set(F.struct("start", "words")).alias("spans")),
        "wanted-spans",
    )
    candidates, _ = BloomFilter(source_spans, F.col("doc_id")).split(texts)
    sources = source_spans.join(candidates, "doc_id").withColumnRenamed(
        "doc_id", "source"
    )
    passages = let(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), slice_passages)
    return stored(sources.select("source", F.inline_outer(passages)), "passages")


def _remove_shard_passages(docs: pa.Table, passages: pa.Table) -> pa.Table:
    """Remove the passages from the documents of one shard."""
    words, word_counts = batches.split_words(docs["text"].combine_chunks())
    offsets = batches.lengths_to_offsets(word_counts)
    doc_indices = np.repeat(np.arange(len(docs)), word_counts)
    covered = _compute_coverage_mask(
        docs["doc_id"].to_pylist(), words, offsets, passages
    )

    run_starts = batches.find_run_starts(doc_indices, covered)
    lengths = np.diff(run_starts, append=len(words))[covered[run_starts]]
    run_starts = run_starts[covered[run_starts]]
    starts = run_starts - offsets[doc_indices[run_starts]]
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    remaining_offsets = batches.lengths_to_offsets(~covered)[offsets]
    remaining_words = batches.to_list_array(
        words.filter(~covered).cast(pa.string()), remaining_offsets
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": word_counts,
            "n_removed": word_counts - np.diff(remaining_offsets),
            "removed": batches.to_list_array(
                spans, np.searchsorted(run_starts, offsets)
            ),
            "text": pc.binary_join(remaining_words, " "),
        }
    )


def _compute_coverage_mask(
    doc_ids: list[int], words: pa.Array, offsets: np.ndarray, passages: pa.Table
) -> np.ndarray:
    """Return a boolean mask of the words covered by a passage from an earlier document."""
    earliest = passages.group_by("passage", use_threads=False).aggregate(
        [("source", "min")]
    )
    passage_words, lengths = batches.split_words(
        earliest["passage"].combine_chunks().cast(words.type)
    )
    vocabulary = passage_words.unique()
    patterns = _encode_words(
        passage_words, batches.lengths_to_offsets(lengths), vocabulary
    )
    encoded_docs = _encode_words(words, offsets, vocabulary)

    covered = np.zeros(len(words), bool)
    for automaton in _build_automata(patterns, earliest["source_min"].to_pylist()):
        for doc_id, encoded_doc, offset in zip(
            doc_ids, encoded_docs, offsets.tolist(), strict=False
        ):
            for last_index, (source, length) in automaton.iter(encoded_doc):
                if source < doc_id:
                    end = offset + (last_index + 1) // _LETTERS_PER_WORD
                    covered[end - length : end] = True
    return covered


def _encode_words(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> list[str]:
    """Encode each word's vocabulary id (0 if unknown) as three characters from disjoint code point ranges.

    This aligns matches to word boundaries and makes automaton size independent of word length.
    """
    word_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy() + 1
    code_points = np.column_stack(
        [word_ids & 63, 64 + (word_ids >> 6 & 63), 128 + (word_ids >> 12)]
    )
    encoded = code_points.astype("<u4").tobytes().decode("utf-32-le")
    char_offsets = (offsets * _LETTERS_PER_WORD).tolist()
    return [
        encoded[start:end]
        for start, end in zip(char_offsets, char_offsets[1:], strict=False)
    ]


def _build_automata(
    patterns: list[str], sources: list[int]
) -> Iterator[ahocorasick.Automaton]:
    """Compile the patterns into automata of about ``AUTOMATON_WORDS`` words each, yielding one at a time."""
    lengths = np.array(
        [len(pattern) // _LETTERS_PER_WORD for pattern in patterns], np.int64
    )
    chunk_starts = batches.find_run_starts(
        batches.lengths_to_starts(lengths) // AUTOMATON_WORDS
    )
    for pattern_indices in np.split(np.arange(len(patterns)), chunk_starts)[1:]:
        automaton = ahocorasick.Automaton()
        for index in pattern_indices.tolist():
            automaton.add_word(patterns[index], (sources[index], int(lengths[index])))
        automaton.make_automaton()
        yield automaton
        automaton.clear()
