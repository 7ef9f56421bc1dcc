"""Pluggable scorers that compute sentiment or topic scores for the ``review`` column.

A scorer preserves all input rows and columns and appends its output columns and an ``error`` column. A row
that cannot be scored gets a non-null error and null outputs; it never fails the job.

* A sentiment scorer adds ``sentiment_score`` in [-1, 1] and a non-negative ``sentiment_magnitude``.
* A topic scorer also takes the topics and adds ``scores``, an array with one value in [0, 1] per topic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

SentimentScorer = Callable[[DataFrame], DataFrame]
TopicScorer = Callable[[DataFrame, Sequence[str]], DataFrame]

BLANK_TEXT = "blank_text"
TOO_LONG = "too_long"
