"""Array literals and arithmetic."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(
    values: list | tuple | dict, data_type: DataType | str = "array<string>"
) -> Column:
    """Build a nested literal. Spark constant-folds it, whereas ``lit`` builds one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def array_sum(values: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty. The array must not contain nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. The array must not contain nulls."""
    return F.try_divide(array_sum(values), F.array_size(values))
