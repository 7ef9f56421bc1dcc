"""Sentiment scoring through an external service (one request per text) or its recorded responses."""

import math
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.text import is_blank
from starsift.operators.joins import skew_aware_join
from starsift.schemas import SENTIMENT, SENTIMENT_MEASURES
from starsift.scoring import BLANK_TEXT
from starsift.scoring.inference import Model, ModelUnavailable, apply_model

# A client takes a text and returns its score and magnitude, or raises.
Client = Callable[[str], tuple[float, float]]


@dataclass(frozen=True)
class ServiceScorer:
    """Sentiment scorer that sends each text to an external service. ``connect`` creates one client per task.

    At most ``tasks * calls_per_task`` requests are in flight; tune these to stay within a quota. If ``tasks``
    is unset, the input is not repartitioned. The client must be thread-safe if ``calls_per_task`` is above
    one. Errors in ``retry_on`` are retried with exponential backoff. A persistent error or an out-of-range
    result rejects only that row. If a task gets no response for ``outage_seconds``, the job fails.
    """

    connect: Callable[[], Client]
    tasks: int | None = None
    calls_per_task: int = 8
    attempts: int = 3
    pause_seconds: float = 0.5
    outage_seconds: float = 900
    retry_on: tuple[type[Exception], ...] = (ConnectionError, TimeoutError)

    def __call__(self, df: DataFrame) -> DataFrame:
        output_schema = StructType([SENTIMENT[name] for name in SENTIMENT_MEASURES])
        return apply_model(
            df.repartition(self.tasks) if self.tasks else df, self._open, output_schema
        )

    def _open(self) -> Model:
        client, outage_start = self.connect(), math.inf

        def score_text(text: str) -> tuple[float, float] | Exception:
            nonlocal outage_start
            try:
                result = _validate_sentiment(*self._with_retries(client, text))
            except Exception as error:
                result = error
            outage_start = (
                min(outage_start, time.monotonic())
                if isinstance(result, self.retry_on)
                else math.inf
            )
            if time.monotonic() - outage_start > self.outage_seconds:
                raise ModelUnavailable(
                    f"the service has not replied for {self.outage_seconds} s: {result}"
                )
            return result

        def score_batch(texts: list[str]) -> list[tuple[float, float] | Exception]:
            if self.calls_per_task == 1:
                return [score_text(text) for text in texts]
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                return list(pool.map(score_text, texts))

        return score_batch

    def _with_retries(self, client: Client, text: str) -> tuple[float, float]:
        for attempt in range(self.attempts - 1):
            try:
                return client(text)
            except self.retry_on:
                time.sleep(self.pause_seconds * 2**attempt)
        return client(text)


@dataclass(frozen=True)
class RecordedScorer:
    """Sentiment scorer that replays recorded ``replies``, matched on exact text, to avoid paying for repeat calls.

    A text is rejected if its response is missing, reports a failure, or lacks an in-range score and magnitude.
    """

    replies: DataFrame

    def __call__(self, df: DataFrame) -> DataFrame:
        sentiment = F.from_json(
            "body", "sentiment struct<score: double, magnitude: double>"
        )["sentiment"]
        is_valid = (
            F.try_parse_json("body").isNotNull()
            & sentiment["score"].between(-1, 1)
            & (sentiment["magnitude"] >= 0)
        )
        status_error = F.concat(
            F.lit("status_"), F.coalesce(F.col("status").cast("string"), F.lit("none"))
        )
        response_error = (
            F.when(~F.col("status").eqNullSafe(200), status_error)
            .when(is_valid, None)
            .otherwise("unusable_reply")
        )
        response = F.struct(sentiment.alias("numbers"), response_error.alias("failure"))
        responses_df = self.replies.groupBy(F.sha2("text", 256).alias("_text")).agg(
            F.max(response).alias("_reply")
        )

        lookup_error = F.when(is_blank(F.col("review")), BLANK_TEXT).when(
            F.isnull("_reply"), "not_recorded"
        )
        error = F.coalesce(lookup_error, "_reply.failure")
        return skew_aware_join(
            df.withColumn("_text", F.sha2("review", 256)), responses_df, ["_text"]
        ).select(
            *df.columns,
            F.when(error.isNull(), F.col("_reply.numbers.score")).alias(
                "sentiment_score"
            ),
            F.when(error.isNull(), F.col("_reply.numbers.magnitude")).alias(
                "sentiment_magnitude"
            ),
            error.alias("error"),
        )


def _validate_sentiment(score: float, magnitude: float) -> tuple[float, float]:
    if not (-1 <= score <= 1 and 0 <= magnitude < math.inf):
        raise ValueError(f"score {score} or magnitude {magnitude} is out of range")
    return float(score), float(magnitude)
