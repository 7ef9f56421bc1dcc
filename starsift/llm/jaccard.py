"""Group near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Count but discard shingles unique to one document, and prune documents with too many to reach the threshold.
3. Sort the remaining shingles (tokens) by document frequency and generate each set's prefix signatures.
4. Verify each set against a pivot, the most typical set with its most frequent signature. Matches form a cluster
   (``is_clan``) that needs no pairwise comparison, so a large group of near duplicates takes linear time.
5. Compare clusters and remaining sets that share a signature in tiles of bounded size. Each tile emits only
   enough edges to connect its similar sets.
6. Compute connected components over the edges.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import batches, postings, prefixes
from starsift.llm.bloom import exclude_doc_ids
from starsift.llm.components import EDGE_SCHEMA, connected_components, stars
from starsift.llm.tables import choose_group_count, deduplicate_by_doc_id, stored
from starsift.operators.joins import skew_aware_join
from starsift.session import register_pickle_by_value

# Approximate size limits for a cell (one side of a comparison tile).
CELL_SETS = 256
CELL_TOKENS = 131_072

_TOKENS_PER_PRODUCT = 8192
_SETS_PER_BATCH = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    A document's set holds its distinct n-grams of ``shingle_words`` words, ASCII-lowercased; a shorter text is
    one shingle. Documents are linked if their similarity is at least ``threshold``, using exact arithmetic. A text
    without words matches nothing. Rows are deduplicated by id, keeping the lexicographically greatest text, and
    rows with a null id are dropped.

    With ``count_links``, ``n_links`` is the number of other documents each one matches. Identical sets are counted
    without comparison, but the distinct sets of a cluster are compared pairwise, which is quadratic in its size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1] and a shingle must have a word"
        )
    register_pickle_by_value()
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = deduplicate_by_doc_id(docs)
    fingerprints = texts.mapInArrow(
        partial(_fingerprint_sets, width=shingle_words),
        "doc_id long, size long, digest binary",
    )
    fingerprints = stored(fingerprints, "shingle-sets")
    by_fingerprint = fingerprints.filter("size > 0").groupBy("digest", "size")
    distinct_sets = stored(
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        ),
        "distinct-sets",
    )

    representatives = exclude_doc_ids(
        texts, fingerprints.join(distinct_sets, "doc_id", "left_anti")
    )
    buckets = choose_group_count(
        docs.sparkSession,
        distinct_sets.agg(F.sum("size")).first()[0],
        postings.POSTINGS_PER_BUCKET,
    )
    shared_shingles = _find_shared_shingles(
        representatives, shingle_words, buckets
    ).join(distinct_sets.select("doc_id", "size"), "doc_id")
    sorted_sets = _sort_tokens_by_frequency(
        stored(
            shared_shingles.filter(_can_reach_threshold(similarity)), "shared-shingles"
        ),
        similarity,
    )
    sets = sorted_sets.drop("counts")
    index = _build_signature_index(sorted_sets, similarity)
    members = _assign_pivot_groups(sets, index, similarity)
    pairs = _find_candidate_group_pairs(index, members)
    # Materialise the edges first: two Python UDFs in one stage would double the Python workers per executor.
    components = connected_components(
        stored(
            _build_similarity_edges(sets, members, pairs, similarity), "verified-links"
        )
    )

    labels = distinct_sets.join(components, F.col("doc_id") == F.col("node"), "left")
    output_columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(parent, first_id, doc_id) AS component_id",
    ]
    if count_links:
        weighted_sets = sets.join(distinct_sets.select("doc_id", "copies"), "doc_id")
        labels = labels.join(
            _count_similar_documents(weighted_sets, members, pairs, similarity),
            "doc_id",
            "left",
        )
        output_columns.append(
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links"
        )
    labels = labels.withColumnRenamed("doc_id", "first_id")
    return fingerprints.join(labels, ["digest", "size"], "left").selectExpr(
        *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group. Null-id rows and all columns are preserved."""
    return exclude_doc_ids(
        docs,
        find_near_duplicate_groups(docs, shingle_words, threshold).filter(
            "component_id < doc_id"
        ),
    )


def _iter_shingles(
    docs: Iterator[pa.RecordBatch], width: int
) -> Iterator[postings.WordWindows]:
    for doc_ids, texts in postings.iter_sorted_chunks(docs):
        yield postings.WordWindows(doc_ids, pc.ascii_lower(texts), width, pad=True)


def _fingerprint_sets(
    docs: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the size and an order-independent digest of each document's shingle set."""
    for shingles in _iter_shingles(docs, width):
        num_docs = len(shingles.doc_ids)
        rows = shingles.row[shingles.distinct]
        hashes = shingles.hash[shingles.distinct]
        hash_sums = np.zeros((2, num_docs), np.uint64)
        np.add.at(hash_sums[0], rows, hashes)
        np.add.at(hash_sums[1], rows, batches.mix_bits(hashes))
        digests = batches.to_binary_array(
            hash_sums.T.ravel(), 2 * np.arange(num_docs + 1)
        )
        sizes = np.bincount(rows, minlength=num_docs)
        yield pa.record_batch(
            {"doc_id": shingles.doc_ids, "size": sizes, "digest": digests}
        )


def _find_shared_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Return as ``tokens`` the shingle hashes each document shares with others. Documents with none are omitted."""

    def emit_postings(docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (shingles.postings(buckets) for shingles in _iter_shingles(docs, width))

    def filter_shared_postings(bucket: pa.Table) -> pa.Table:
        hashes = postings.unpack_postings(bucket, "hash")
        doc_ids = postings.unpack_postings(bucket, "doc_id")
        first_indices = batches.first_occurrence_indices(hashes)
        is_shared = np.bincount(first_indices)[first_indices] > 1
        matched_ids = doc_ids[is_shared]
        batches.release_memory()
        return pa.table(
            postings.pack_postings(
                batches.mix_bits(matched_ids),
                buckets,
                hash=hashes[is_shared],
                doc_id=matched_ids,
            )
        )

    def collect_tokens(bucket: pa.Table) -> pa.Table:
        hashes = postings.unpack_postings(bucket, "hash")
        doc_ids = postings.unpack_postings(bucket, "doc_id")
        order = np.lexsort((hashes, doc_ids))
        order = order[batches.find_run_starts(doc_ids[order], hashes[order])]
        starts = batches.find_run_starts(doc_ids[order])
        tokens = batches.to_list_array(hashes[order], np.append(starts, len(order)))
        return pa.table({"doc_id": doc_ids[order[starts]], "tokens": tokens})

    schema = postings.packed_schema("hash", "doc_id")
    shared_postings = (
        texts.mapInArrow(emit_postings, schema)
        .groupBy("bucket")
        .applyInArrow(filter_shared_postings, schema)
    )
    return shared_postings.groupBy("bucket").applyInArrow(
        collect_tokens, "doc_id long, tokens array<long>"
    )


def _can_reach_threshold(similarity: Fraction) -> Column:
    return (
        F.size("tokens").cast("long") * similarity.denominator
        >= F.col("size") * similarity.numerator
    )


def _is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, similarity: Fraction
) -> T:
    return (
        overlap * similarity.denominator >= (size_sum - overlap) * similarity.numerator
    )


def _sort_tokens_by_frequency(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Sort each set's ``tokens`` by ascending document frequency and add those frequencies as ``counts``."""
    doc_tokens = sets.select("doc_id", "size", F.explode("tokens").alias("token"))
    token_counts = stored(
        doc_tokens.groupBy("token").count().filter("count > 1"), "token-counts"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))
    sorted_sets = (
        doc_tokens.join(token_counts, "token")
        .groupBy("doc_id", "size")
        .agg(sorted_tokens.alias("ranked"))
    )
    sorted_sets = sorted_sets.selectExpr(
        "doc_id", "size", "ranked.token AS tokens", "ranked.count AS counts"
    )
    return stored(sorted_sets.filter(_can_reach_threshold(similarity)), "ranked-sets")


def _generate_signatures(
    sets: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield one row per set and signature. The ``typical`` score is higher for sets with more frequent tokens."""
    for batch in sets:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            chunk = batch.slice(start, _SETS_PER_BATCH)
            signatures_by_set, typicality_scores = [], []
            for size, tokens, counts in zip(
                chunk["size"].to_pylist(), chunk["tokens"], chunk["counts"], strict=True
            ):
                sorted_tokens = tokens.values.to_numpy()
                frequencies = counts.values.to_numpy()
                signatures_by_set.append(
                    prefixes.signatures(
                        sorted_tokens.tolist(), frequencies.tolist(), size, similarity
                    )
                )
                typicality_scores.append(np.log(frequencies).sum() / size)
            lengths = [len(signatures) for signatures in signatures_by_set]
            yield pa.record_batch(
                {
                    "signature": pa.array(
                        [
                            signature
                            for signatures in signatures_by_set
                            for signature in signatures
                        ],
                        pa.int64(),
                    ),
                    "indexed": pa.array(
                        [
                            indexed
                            for signatures in signatures_by_set
                            for indexed in signatures.values()
                        ],
                        pa.bool_(),
                    ),
                    "doc_id": np.repeat(chunk["doc_id"].to_numpy(), lengths),
                    "typical": np.repeat(typicality_scores, lengths),
                }
            )


def _build_signature_index(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Build an inverted index of signatures that yield candidates, with their set count (``holders``) and ``pivot``."""
    schema = "signature long, indexed boolean, doc_id long, typical double"
    entries = stored(
        sets.mapInArrow(partial(_generate_signatures, similarity=similarity), schema),
        "signatures",
    )
    signature_stats = entries.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.bool_or("indexed").alias("useful"),
        F.max(F.struct("typical", "doc_id"))["doc_id"].alias("pivot"),
    )
    signature_stats = signature_stats.filter("useful AND holders > 1").drop("useful")
    return stored(
        skew_aware_join(
            entries.drop("typical"), signature_stats, ["signature"], "inner"
        ),
        "signature-index",
    )


def _find_candidate_group_pairs(index: DataFrame, members: DataFrame) -> DataFrame:
    """Return the (``group``, ``other``) pairs that may contain similar sets, including self-pairs."""
    group_signatures = (
        index.join(members, "doc_id")
        .groupBy("signature", "group")
        .agg(F.bool_or("indexed").alias("indexed"))
    )
    other_signatures = group_signatures.selectExpr("signature", "group AS other")
    pairs = group_signatures.filter("indexed").join(other_signatures, "signature")
    pairs = pairs.selectExpr(
        "least(group, other) AS group", "greatest(group, other) AS other"
    ).distinct()
    return stored(pairs, "group-pairs")


def _build_similarity_edges(
    sets: DataFrame, members: DataFrame, pairs: DataFrame, similarity: Fraction
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full similarity graph."""

    def emit_edges(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _find_similar_pairs(tiles, similarity):
            yield stars(left["doc_id"].to_numpy(), right["doc_id"].to_numpy())

    pivot_edges = members.filter("group.is_clan").selectExpr(
        "doc_id AS node", "group.pivot AS parent"
    )
    tiles = _build_tiles(
        sets, members, pairs.filter("group != other OR NOT group.is_clan")
    )
    return pivot_edges.union(tiles.mapInArrow(emit_edges, EDGE_SCHEMA))


def _count_similar_documents(
    sets: DataFrame, members: DataFrame, pairs: DataFrame, similarity: Fraction
) -> DataFrame:
    """Sum the ``copies`` of each set's matches as ``partners``, pre-aggregating per tile to avoid shuffling pairs."""

    def count_matches(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _find_similar_pairs(tiles, similarity):
            doc_ids, inverse = np.unique(
                np.concatenate([left["doc_id"], right["doc_id"]]), return_inverse=True
            )
            match_counts = np.bincount(
                inverse, np.concatenate([right["copies"], left["copies"]])
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "partners": match_counts.astype(np.int64)}
            )

    partial_counts = _build_tiles(sets, members, pairs).mapInArrow(
        count_matches, "doc_id long, partners long"
    )
    return stored(
        partial_counts.groupBy("doc_id").agg(F.sum("partners").alias("partners")),
        "partner-counts",
    )


def _assign_pivot_groups(
    sets: DataFrame, index: DataFrame, similarity: Fraction
) -> DataFrame:
    """Assign each indexed set a ``group``: its ``pivot`` and whether it is connected to that pivot (``is_clan``)."""
    top_signature = F.max(F.struct("holders", "signature", "pivot"))
    assignments = index.groupBy("doc_id").agg(top_signature["pivot"].alias("pivot"))
    pivots = sets.selectExpr(
        "doc_id AS pivot", "size AS pivot_size", "tokens AS pivot_tokens"
    )
    overlap = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("long")
    matches_pivot = _is_similar(
        overlap, F.col("size") + F.col("pivot_size"), similarity
    )
    verified = (
        assignments.join(sets, "doc_id")
        .join(pivots, "pivot")
        .select("doc_id", "pivot", matches_pivot.alias("is_clan"))
    )
    verified = stored(verified, "pivot-links")
    # If a pivot belongs to another cluster, reassign the sets that match it to that cluster's pivot.
    parent_pivots = verified.filter("is_clan").selectExpr(
        "doc_id AS pivot", "is_clan", "pivot AS head"
    )
    group = F.struct(F.coalesce("head", "pivot").alias("pivot"), "is_clan")
    return stored(
        verified.join(parent_pivots, ["pivot", "is_clan"], "left").select(
            "doc_id", group.alias("group")
        ),
        "groups",
    )


def _build_tiles(sets: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Hash-partition groups into cells and return every (``cell``, ``other_cell``) tile of each candidate pair."""
    candidate_groups = pairs.select(
        F.explode(F.array("group", "other")).alias("group")
    ).distinct()
    candidate_sets = stored(
        skew_aware_join(members, candidate_groups, ["group"], "inner").join(
            sets, "doc_id"
        ),
        "paired-sets",
    )
    cell_fraction = F.greatest(
        F.size("tokens") / CELL_TOKENS, F.lit(1 / CELL_SETS)
    ).cast("decimal(20, 9)")
    cell_counts = stored(
        candidate_sets.groupBy("group").agg(
            F.ceil(F.sum(cell_fraction)).cast("long").alias("parts")
        ),
        "cell-counts",
    )
    cells = (
        candidate_sets.join(cell_counts, "group")
        .groupBy("group", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct(*sets.columns)).alias("cell"))
    )
    cells = stored(cells, "cells")
    cell_pairs = (
        pairs.join(cells.select("group", "part"), "group")
        .join(cells.selectExpr("group AS other", "part AS other_part"), "other")
        .filter("group != other OR part <= other_part")
    )
    other_cells = cells.toDF("other", "other_part", "other_cell")
    return (
        cell_pairs.join(cells, ["group", "part"])
        .join(other_cells, ["other", "other_part"])
        .select("cell", "other_cell")
    )


def _find_similar_pairs(
    tiles: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each tile's similar pairs as aligned left and right batches, without tokens. Skip tiles with none."""
    for batch in tiles:
        for cells in zip(batch["cell"], batch["other_cell"], strict=True):
            left, right = (
                pa.RecordBatch.from_struct_array(cell.values) for cell in cells
            )
            size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
            is_match = _is_similar(
                _compute_overlap_matrix(left["tokens"], right["tokens"]),
                size_sums,
                similarity,
            )
            rows, columns = np.nonzero(
                np.triu(is_match, 1)
                if left["doc_id"].equals(right["doc_id"])
                else is_match
            )
            if len(rows):
                yield left.drop_columns("tokens").take(rows), right.drop_columns(
                    "tokens"
                ).take(columns)


def _compute_overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the tokens shared by each pair of left and right sets by multiplying their indicator matrices."""
    shared_tokens = pa.array(np.intersect1d(left.flatten(), right.flatten()))

    def iter_indicator_blocks(sets: pa.ListArray) -> Iterator[np.ndarray]:
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths())
        columns = (
            pc.index_in(sets.flatten(), value_set=shared_tokens)
            .fill_null(-1)
            .to_numpy()
        )
        for start in range(0, len(shared_tokens), _TOKENS_PER_PRODUCT):
            block = np.zeros(
                (len(sets), min(_TOKENS_PER_PRODUCT, len(shared_tokens) - start)),
                np.float32,
            )
            in_block = (columns >= start) & (columns < start + _TOKENS_PER_PRODUCT)
            block[rows[in_block], columns[in_block] - start] = 1
            yield block

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        iter_indicator_blocks(left), iter_indicator_blocks(right), strict=True
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps
