"""K-means segmentation of reviews by their complaint profile.

Iterations use plain aggregations rather than Spark's k-means estimator, whose initialization depends on the input
partitioning and which may leave clusters empty. This implementation is deterministic across reruns.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import nested_literal
from starsift.jobs.outcome import require_parameters
from starsift.operators.pairing import aggregate_per_review, aggregate_by
from starsift.schemas import COMPLAINTS
from starsift.session import materialize
from starsift.sources.catalog import open_table

_INIT_PASSES = 4
_OVERSAMPLING_FACTOR = 2
_INIT_TRIALS = 8
_INIT_MAX_ITERATIONS = 30


def segment_reviews(
    scores: DataFrame,
    *,
    output: str,
    labels: Sequence[str] = COMPLAINTS,
    num_segments: int = 7,
    tolerance: float = 0.002,
    max_steps: int = 100,
) -> DataFrame:
    """Return each fully scored review's ``segment`` and its ``distance`` to that segment's mean.

    Iterates over all reviews until the fraction that would be reassigned is at most ``tolerance``, and fails if it
    does not converge within ``max_steps``. Overwrites the table at ``output`` with each segment's mean and size.
    """
    require_parameters(output=output)
    profiles = aggregate_per_review(
        scores, *(f"max(`{label}`) AS `{label}`" for label in labels)
    ).dropna()
    points = materialize(profiles, "profiles")
    centres, sizes, means = _run_kmeans(
        points,
        labels,
        _init_centres(points, labels, num_segments),
        tolerance,
        max_steps,
    )
    segment_ids = np.arange(len(sizes), dtype=np.int32)
    summary = {"segment": segment_ids, "size": sizes} | dict(
        zip(labels, means.T, strict=True)
    )
    open_table(scores.sparkSession, output).replace(
        scores.sparkSession.createDataFrame(pa.table(summary))
    )
    assigned = _with_distances(
        _with_nearest_centre(points, labels, centres, "segment"), labels, means
    )
    return assigned.selectExpr(
        "market", "id", "segment", "sqrt(distances[segment]) AS distance"
    )


def _run_kmeans(
    points: DataFrame,
    labels: Sequence[str],
    initial_centres: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run k-means and return the centres that define the final segments, with those segments' sizes and means."""
    centres = initial_centres
    sizes = np.zeros(0, dtype=np.int64)
    means = initial_centres
    if not len(initial_centres):
        return centres, sizes, means
    for _ in range(max_steps):
        centres = means
        sizes, means = _compute_segment_means(points, labels, centres)
        if not sizes.all():
            means[np.argmin(sizes)] = _find_farthest_point(
                points, labels, means[sizes > 0]
            )
        elif (
            _count_reassigned_points(points, labels, centres, means)
            <= tolerance * sizes.sum()
        ):
            return centres, sizes, means
    raise ValueError(f"the segments have not settled after {max_steps} steps")


def _with_distances(
    points: DataFrame, labels: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the squared ``distances`` to the centres."""
    diffs = (f"(`{label}` - centre[{index}])" for index, label in enumerate(labels))
    sum_of_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
    with_centres = points.withColumn(
        "distances", nested_literal(centres.tolist(), "array<array<double>>")
    )
    return with_centres.withColumn(
        "distances", F.expr(f"transform(distances, centre -> {sum_of_squares})")
    )


def _with_nearest_centre(
    points: DataFrame, labels: Sequence[str], centres: np.ndarray, output_column: str
) -> DataFrame:
    nearest_index = F.expr("int(array_position(distances, array_min(distances)) - 1)")
    return (
        _with_distances(points, labels, centres)
        .withColumn(output_column, nearest_index)
        .drop("distances")
    )


def _compute_segment_means(
    points: DataFrame, labels: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    assigned = _with_nearest_centre(points, labels, centres, "segment")
    sizes = np.zeros(len(centres), dtype=np.int64)
    means = centres.copy()
    for segment, size, *mean in aggregate_by(
        assigned, ["segment"], "count(*)", *(f"avg(`{label}`)" for label in labels)
    ).collect():
        sizes[segment], means[segment] = size, mean
    # Floating-point sums depend on summation order, so round to keep tie-breaking deterministic.
    return sizes, means.round(12)


def _count_reassigned_points(
    points: DataFrame,
    labels: Sequence[str],
    old_centres: np.ndarray,
    new_centres: np.ndarray,
) -> int:
    return (
        _with_nearest_centre(
            _with_nearest_centre(points, labels, old_centres, "old"),
            labels,
            new_centres,
            "new",
        )
        .filter("old != new")
        .count()
    )


def _find_farthest_point(
    points: DataFrame, labels: Sequence[str], centres: np.ndarray
) -> Sequence[float]:
    farthest = F.max(F.struct(F.array_min("distances"), *labels))
    return _with_distances(points, labels, centres).agg(farthest).first()[0][1:]


def _init_centres(
    points: DataFrame, labels: Sequence[str], num_segments: int
) -> np.ndarray:
    """Initialize centres with k-means|| (Bahmani et al., 2012), using hashes in place of random numbers.

    Each pass samples a few points, weighted by squared distance to the nearest existing candidate, so that rare but
    distant profiles are also sampled. The candidates are then clustered, weighted by their number of assigned points.
    """
    distinct_points = materialize(
        aggregate_by(points, list(labels), "count(*) AS _copies"), "different-profiles"
    )
    candidates = np.zeros((0, len(labels)))
    for pass_index in range(_INIT_PASSES):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(pass_index), *labels), 12) + 0.5
        ) / 2**52
        weight = F.expr("_copies * coalesce(array_min(distances), 1)")
        # Weighted sampling without replacement: draw exponential keys with the weights as rates and take the smallest.
        keyed_points = _with_distances(distinct_points, labels, candidates).withColumn(
            "_time", F.try_divide(-F.log(uniform), weight)
        )
        sampled = (
            keyed_points.filter("_time IS NOT NULL")
            .orderBy("_time", *labels)
            .limit(_OVERSAMPLING_FACTOR * num_segments)
        )
        candidates = np.vstack([candidates, *sampled.select(*labels).collect()])
    if len(candidates) <= num_segments:
        return candidates
    return _run_weighted_kmeans(
        *_compute_segment_means(points, labels, candidates), num_segments
    )


def _run_weighted_kmeans(
    weights: np.ndarray, candidates: np.ndarray, num_segments: int
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means++ runs on the candidates."""

    def compute_squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((candidates[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_trial(rng: np.random.Generator) -> np.ndarray:
        centres = rng.choice(candidates, 1, p=weights / weights.sum())
        while len(centres) < num_segments:
            costs = weights * compute_squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, rng.choice(candidates, 1, p=costs / costs.sum())]
            )
        for _ in range(_INIT_MAX_ITERATIONS):
            assignments = compute_squared_distances(centres).argmin(axis=1)
            for index in np.unique(assignments):
                centres[index] = np.average(
                    candidates[assignments == index],
                    axis=0,
                    weights=weights[assignments == index],
                )
        return centres

    trials = (run_trial(np.random.default_rng(seed)) for seed in range(_INIT_TRIALS))
    return min(
        trials,
        key=lambda centres: weights @ compute_squared_distances(centres).min(axis=1),
    )
