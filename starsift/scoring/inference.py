"""Batch inference over review texts with a Python model on the executors."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from starsift.scoring import BLANK_TEXT
from starsift.session import register_pickle_by_value

# For each text, a model returns a tuple of outputs, or an exception if it rejects that text.
Model = Callable[[list[str]], Sequence[tuple | Exception]]

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


class ModelUnavailable(Exception):
    """Raised when a model cannot score any text. Fails the job instead of rejecting individual rows."""


def apply_model(
    df: DataFrame,
    load_model: Callable[[], Model],
    output_schema: StructType,
    batch_size: int = 256,
) -> DataFrame:
    """Run a model on each row's ``review`` and append the ``output_schema`` columns and an ``error`` column.

    The model is loaded once per non-empty partition and is never called with blank text. If a call raises,
    the batch is bisected to isolate the failing texts, so the rest are still scored. Failure to load the
    model fails the job.
    """
    register_pickle_by_value()
    schema = StructType(
        [*df.schema, *output_schema, StructField("error", StringType())]
    )
    output_types = [to_arrow_type(field.dataType) for field in output_schema]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = load_model() if model is None else model
            results = _predict_in_batches(
                model, batch.column("review").to_pylist(), batch_size
            )
            output_arrays = [
                pa.array(
                    [
                        None if isinstance(result, str) else result[index]
                        for result in results
                    ],
                    arrow_type,
                )
                for index, arrow_type in enumerate(output_types)
            ]
            errors = pa.array(
                [result if isinstance(result, str) else None for result in results],
                pa.string(),
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *output_arrays, errors], schema.names
            )

    return df.mapInArrow(score_partition, schema)


def _predict_in_batches(
    model: Model, texts: list[str | None], batch_size: int
) -> list[tuple | str]:
    """Return the outputs or an error message for each text. Texts are deduplicated and batched by length."""
    unique_texts = sorted(
        (
            text
            for text in dict.fromkeys(texts)
            if text and text.strip(_ASCII_WHITE_SPACE)
        ),
        key=len,
    )
    results = {}
    for start in range(0, len(unique_texts), batch_size):
        batch = unique_texts[start : start + batch_size]
        for text, result in zip(
            batch, _predict_with_error_isolation(model, batch), strict=True
        ):
            results[text] = (
                f"{type(result).__name__}: {result}"
                if isinstance(result, Exception)
                else result
            )
    return [results.get(text, BLANK_TEXT) for text in texts]


def _predict_with_error_isolation(
    model: Model, texts: list[str]
) -> list[tuple | Exception]:
    try:
        return list(model(texts))
    except ModelUnavailable:
        raise
    except Exception as error:
        if len(texts) == 1:
            return [error]
        middle = len(texts) // 2
        return _predict_with_error_isolation(
            model, texts[:middle]
        ) + _predict_with_error_isolation(model, texts[middle:])
