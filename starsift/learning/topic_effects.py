"""Estimate each topic's effect on the star rating, controlling for the other topics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.learning.sums import sum_over_tasks
from starsift.operators.joins import skew_aware_join
from starsift.operators.pairing import join_aggregates, aggregate_per_review
from starsift.schemas import COMPLAINTS, KEY_COLUMNS, NEEDS
from starsift.session import cached

_TERMS = ("intercept", *NEEDS, *COMPLAINTS)
_RESULT_SCHEMA = pa.schema(
    [("term", pa.string()), ("coefficient", pa.float64()), ("row_count", pa.int64())]
)


def fit_topic_effects(
    reviews: DataFrame, needs: DataFrame, complaints: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit an exact ridge regression of stars on the 19 topic scores, over all complete rows of the joined inputs.

    The many-to-many join is never materialized. A key's joined rows have the same cross-product sums as its mean
    row weighted by the row count, plus the deviations of its need and complaint rows from that mean.
    Spark aggregates these into one 21 by 21 matrix, and only the normal equations are solved on the driver.
    """
    topic_tables = {"needs": (needs, NEEDS), "complaints": (complaints, COMPLAINTS)}
    complete_cases = {
        name: (df.dropna(subset=list(labels)), labels)
        for name, (df, labels) in topic_tables.items()
    }
    means_df = join_aggregates(
        aggregate_per_review(
            reviews.dropna(subset=["stars"]),
            "count(*) AS review_rows",
            "avg(double(stars)) AS stars",
        ),
        *(
            aggregate_per_review(
                df,
                f"count(*) AS {name}_rows",
                *(f"avg(`{label}`) AS {label}_mean" for label in labels),
            )
            for name, (df, labels) in complete_cases.items()
        ),
    ).selectExpr("*", "double(review_rows) * needs_rows * complaints_rows AS weight")

    with cached(means_df):
        design_df = means_df.selectExpr(
            "weight", "1D", *(f"{label}_mean" for label in _TERMS[1:]), "stars"
        )
        for name, (df, labels) in complete_cases.items():
            design_df = design_df.union(_compute_deviations(df, means_df, name, labels))
        moments = weighted_moments(design_df)

    row_count = round(moments[0, 0])
    result_rows = []
    if row_count:
        penalty_matrix = np.diag([0.0] + [penalty] * (len(_TERMS) - 1))
        coefficients = np.linalg.solve(
            moments[:-1, :-1] + penalty_matrix, moments[:-1, -1]
        )
        result_rows = [
            {"term": term, "coefficient": value, "row_count": row_count}
            for term, value in zip(_TERMS, coefficients, strict=True)
        ]
    return reviews.sparkSession.createDataFrame(
        pa.Table.from_pylist(result_rows, _RESULT_SCHEMA)
    )


def weighted_moments(df: DataFrame) -> np.ndarray:
    """Return the matrix of sums of ``w * x[i] * x[j]``, where ``w`` is the first column and ``x`` the others."""
    size = len(df.columns) - 1

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        weight, *columns = (column.to_numpy() for column in batch.columns)
        values = np.stack(columns)
        total += (values * weight) @ values.T

    return sum_over_tasks(
        df.toDF(*(f"column_{index}" for index in range(size + 1))),
        (size, size),
        accumulate,
    )


def _compute_deviations(
    scores: DataFrame, means: DataFrame, table_name: str, labels: Sequence[str]
) -> DataFrame:
    deviation_exprs = (
        f"`{term}` - {term}_mean" if term in labels else "0D" for term in _TERMS
    )
    multi_row_df = skew_aware_join(
        scores, means.filter(f"{table_name}_rows > 1"), KEY_COLUMNS, "inner"
    )
    return multi_row_df.selectExpr(
        f"weight / {table_name}_rows", *deviation_exprs, "0D"
    )
