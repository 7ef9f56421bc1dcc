"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The forest is built from a sample, and every vector is indexed by its leaf in each tree. A query probes the best
leaves from the forest's shared priority queue and is routed to the cells that contain them, where the candidates are
ranked by exact distance. The number of leaves to probe is calibrated against brute-force search, so that the recall
target holds on any data.

Input tables have ``vec_id`` and ``embedding`` columns. Rows with a null id are ignored, as are vectors that are null,
are all zeros, differ from the most common dimension, or contain a null or non-finite component. Rows that share an id
are treated as a single query or candidate, using their minimum distance.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.llm import batches
from starsift.llm.forest import Forest
from starsift.llm.tables import sample_at_most, stored
from starsift.operators.joins import broadcast_if_small
from starsift.session import register_pickle_by_value

# Approximate number of vectors and queries processed in one cogroup call.
CELL_VECTORS = 4096
CELL_QUERIES = 4096

_FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    trees: int = 4,
    forest_sample: int = 32_768,
    recall_sample: int = 200,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding vectors with the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to the smaller id.
    The forest is built from at most ``forest_sample`` vectors. At most ``recall_sample`` queries are also compared
    with all vectors, to estimate how many leaves must be probed to reach the target ``recall``.
    """
    if k < 1 or trees < 1 or not 0 < recall <= 1:
        raise ValueError("k and trees must be positive, and recall in (0, 1]")
    register_pickle_by_value()
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dimension = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    vectors, queries = (
        df.filter(F.size("embedding") == F.lit(dimension)) for df in (vectors, queries)
    )
    sample_key = F.struct("vec_id", "embedding")
    query_sample = sample_at_most(queries, recall_sample, sample_key).toArrow()
    if not len(query_sample):
        return _best(
            vectors.limit(0).selectExpr("vec_id AS query_id", "vec_id", "0D AS score"),
            k,
        )

    forest = Forest.grow(
        _to_embedding_matrix(
            sample_at_most(vectors, forest_sample, sample_key).toArrow()
        ),
        trees,
    )
    indexed_df = stored(
        vectors.withColumn("leaves", _assign_leaves(forest)), "filed-vectors"
    )
    layout = _CellLayout(forest, indexed_df)
    probe_fn = partial(
        _generate_probes,
        forest=forest,
        layout=layout,
        k=k,
        leaves=_estimate_leaves_to_probe(forest, indexed_df, query_sample, k, recall),
    )
    schema = f"cell long, vec_id long, embedding {dict(queries.dtypes)['embedding']}, leaves array<int>"
    probes = stored(queries.mapInArrow(probe_fn, schema), "probes")
    candidates = indexed_df.select("vec_id", "embedding", F.inline(layout.places()))
    return _best(_search_cells(probes, candidates, k), k)


class _CellLayout:
    """Partitions the concatenated leaves into fixed-size cells, packing small leaves and splitting skewed ones."""

    def __init__(self, forest: Forest, indexed_df: DataFrame):
        leaf_counts = (
            indexed_df.select(F.explode("leaves").alias("leaf"))
            .groupBy("leaf")
            .count()
            .toArrow()
        )
        self.sizes = np.zeros(forest.leaf_count, np.int64)
        self.sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        self._starts = batches.lengths_to_starts(self.sizes)
        self._cell_size = CELL_VECTORS

    def places(self) -> Column:
        """Return the ``leaf`` and ``cell`` of an indexed vector in each tree."""
        starts, sizes = (
            nested_literal(values.tolist(), "array<long>")
            for values in (self._starts, self.sizes)
        )

        def assign_cell(leaf: Column) -> Column:
            offset = F.get(starts, leaf) + F.pmod(
                F.xxhash64("vec_id"), F.get(sizes, leaf)
            )
            return F.struct(
                leaf.alias("leaf"), F.floor(offset / self._cell_size).alias("cell")
            )

        return F.transform("leaves", assign_cell)

    def cells(self, leaves: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the cells that overlap the given leaves, and the subset of those leaves in each cell."""
        leaves = np.sort(leaves[self.sizes[leaves] > 0])
        first_cells = self._starts[leaves] // self._cell_size
        cell_counts = (
            (self._starts[leaves] + self.sizes[leaves] - 1) // self._cell_size
            - first_cells
            + 1
        )
        cells = batches.concat_ranges(first_cells, cell_counts)
        run_starts = batches.find_run_starts(cells)
        return cells[run_starts], batches.to_list_array(
            np.repeat(leaves, cell_counts).astype(np.int32),
            np.append(run_starts, len(cells)),
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    vectors = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _assign_leaves(forest: Forest) -> Column:
    def find_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = forest.leaves(
            _to_embedding_matrix(pa.table({"embedding": embeddings}))
        )
        return batches.to_list_array(
            leaf_ids.ravel().astype(np.int32),
            leaf_ids.shape[1] * np.arange(len(leaf_ids) + 1),
        )

    return F.arrow_udf(find_leaves, "array<int>")("embedding")


def _estimate_leaves_to_probe(
    forest: Forest, indexed_df: DataFrame, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of leaves the sampled queries must probe to reach the target recall."""
    query_ids = query_sample["vec_id"].to_pylist()
    query_vectors = _to_embedding_matrix(query_sample)

    def search_brute_force(
        vector_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in vector_batches:
            ids = batch["vec_id"].to_numpy()
            candidates = _to_embedding_matrix(batch)
            queries = zip(
                query_ids,
                query_vectors,
                [np.arange(len(ids))] * len(query_vectors),
                strict=True,
            )
            neighbours, row_indices = _rank_exactly(queries, ids, candidates, k)
            yield neighbours.append_column("leaves", batch["leaves"].take(row_indices))

    ground_truth = _select_top_k(
        indexed_df.mapInArrow(search_brute_force, f"{_FOUND}, leaves array<int>"), k
    ).collect()
    leaf_ranks = dict(
        zip(
            query_ids,
            (np.argsort(list(forest.search(vector))) for vector in query_vectors),
            strict=True,
        )
    )
    first_hit_ranks = [
        leaf_ranks[row.query_id][row.leaves].min() for row in ground_truth
    ]
    return int(np.quantile(first_hit_ranks or [0], recall, method="higher")) + 1


def _generate_probes(
    queries: Iterator[pa.RecordBatch],
    forest: Forest,
    layout: _CellLayout,
    k: int,
    leaves: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and cell to search, with the ``leaves`` to probe in that cell."""
    # Every tree may return the same vectors, and one of them may be the query itself.
    min_candidates = len(forest.offsets) * (k + 1)
    for batch in queries:
        for row_index, query_vector in enumerate(_to_embedding_matrix(batch)):
            queue = forest.search(query_vector)
            probed_leaves = list(islice(queue, leaves))
            while (
                layout.sizes[probed_leaves].sum() < min_candidates
                and len(probed_leaves) < forest.leaf_count
            ):
                probed_leaves.append(next(queue))
            cells, cell_leaves = layout.cells(np.array(probed_leaves))
            copies = batch.take(np.full(len(cells), row_index))
            yield pa.record_batch(
                [pa.array(cells), *copies.columns, cell_leaves],
                ["cell", *copies.schema.names, "leaves"],
            )


def _search_cells(probes: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query and cell. Hot cells are replicated once per block of queries."""

    def search_cell(cell_probes: pa.Table, cell_vectors: pa.Table) -> pa.Table:
        if not len(cell_probes) or not len(cell_vectors):
            return pa.table(_rank_exactly([], np.zeros(0, np.int64), np.zeros(0), k)[0])
        leaves = cell_vectors["leaf"].to_numpy()
        row_indices = (
            np.flatnonzero(np.isin(leaves, probed_leaves.values.to_numpy()))
            for probed_leaves in cell_probes["leaves"]
        )
        queries = zip(
            cell_probes["vec_id"].to_pylist(),
            _to_embedding_matrix(cell_probes),
            row_indices,
            strict=True,
        )
        return pa.table(
            _rank_exactly(
                queries,
                cell_vectors["vec_id"].to_numpy(),
                _to_embedding_matrix(cell_vectors),
                k,
            )[0]
        )

    block_counts = stored(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / CELL_QUERIES).alias("blocks")),
        "cell-demand",
    )
    block_counts = broadcast_if_small(block_counts, block_counts.count())
    probe_blocks = probes.join(block_counts, "cell").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    candidate_blocks = candidates.join(block_counts, "cell").withColumn(
        "block", F.explode(F.expr("sequence(0L, blocks - 1)"))
    )
    probe_blocks, candidate_blocks = (
        df.drop("blocks").groupBy("cell", "block")
        for df in (probe_blocks, candidate_blocks)
    )
    return probe_blocks.cogroup(candidate_blocks).applyInArrow(search_cell, _FOUND)


def _rank_exactly(
    queries: Iterable[tuple[int, np.ndarray, np.ndarray]],
    ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each query's ``k`` nearest distinct ids, excluding its own, and their row indices in ``candidates``.

    Each query is a tuple of its id, its vector and the indices of the candidate rows to compare it with.
    """
    query_ids, neighbour_indices, scores = [], [], []
    for query_id, query_vector, row_indices in queries:
        row_indices = row_indices[ids[row_indices] != query_id]
        differences = candidates[row_indices]
        differences -= query_vector
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        order = np.lexsort((ids[row_indices], distances))
        top_k = order[
            batches.first_occurrence_indices(ids[row_indices[order]])
            == np.arange(len(order))
        ][:k]
        query_ids += [query_id] * len(top_k)
        neighbour_indices += row_indices[top_k].tolist()
        scores += distances[top_k].tolist()
    neighbour_indices = np.array(neighbour_indices, np.int64)
    columns = {
        "query_id": np.array(query_ids, np.int64),
        "vec_id": ids[neighbour_indices],
        "score": np.array(scores, float),
    }
    return pa.record_batch(columns), neighbour_indices


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return scored_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _best(scored_df: DataFrame, k: int) -> DataFrame:
    deduplicated_df = scored_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return _select_top_k(deduplicated_df, k).select(
        "query_id", "rank", "vec_id", "score"
    )
