import math

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import neighbours
from starsift.llm.forest import Forest
from starsift.llm.neighbours import nearest_neighbours
from tests.support import values


def create_vectors_df(spark, rows):
    ids, vectors = list(zip(*rows, strict=True)) or ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    conflicting_columns = {
        name: pa.array([name] * len(ids), pa.string())
        for name in ("leaves", "cell", "score", "rank")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(3)


def compute_recall(
    results: list, points: np.ndarray, query_ids: range, k: int = 10
) -> float:
    """Validate each query's ranks and distances, then return recall@k against the exact neighbours."""
    hits = 0
    for query_id in query_ids:
        distances = np.sqrt(
            ((points.astype(float) - points[query_id]) ** 2).sum(axis=1)
        )
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and scores == pytest.approx(
            distances[list(ids)], abs=1e-12
        )
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (distances[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k].tolist()))
    return hits / (k * len(query_ids))


def test_recall_holds_on_skewed_data_larger_than_sample_sizes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 300)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 60)
    points = np.random.default_rng(0).normal(size=(3000, 24)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, enumerate(points))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        forest_sample=1024,
        recall_sample=60,
    )
    assert compute_recall(values(result_df), points, range(0, 3000, 10)) > 0.93


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (4, [1, 3]),
        (3, [1, -3]),
        (3, [1, -3]),
        (5, [1, 0]),
        (5, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 100), (None, [1, 0])]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert values(result_df) == [(0, 1, 5, 0.0), (0, 2, 3, 3.0), (0, 3, 4, 3.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    result_df = nearest_neighbours(
        create_vectors_df(spark, rows), create_vectors_df(spark, rows)
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def test_forest_search_starts_at_query_leaves_and_visits_every_leaf():
    points = np.random.default_rng(1).normal(size=(600, 8))
    forest = Forest.grow(points, trees=3)
    visit_order = list(forest.search(points[0]))
    assert visit_order[:3] == forest.leaves(points[:1])[0].tolist()
    assert sorted(visit_order) == list(range(forest.leaf_count))
    assert np.ptp(np.bincount(forest.leaves(points).ravel())) <= 4
