"""Sum fixed-size arrays over all rows to compute the statistics used for model fitting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.session import register_pickle_by_value


def sum_over_tasks(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate each partition's batches into an array of ``shape`` with ``accumulate``, then sum the arrays element-wise.

    Partial sums are combined in a shuffle, so the driver collects a single array regardless of the number of tasks.
    """
    result = np.zeros(shape)
    if not result.size:
        return result
    register_pickle_by_value()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return result
