"""Linear text models trained on stored scores, as a substitute for a remote service or a large model.

Both train on reviews dated before a cutoff date and are evaluated on the rest, whose scores are not used in
training. A model is saved as a table of token weights, which the scorers in ``scoring.linear`` load.
Every token is hashed to a feature and saved with that feature's weight, so rare tokens are never dropped.
"""

import datetime
import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import parse_day, review_day
from starsift.functions.labels import topics_from_columns
from starsift.functions.text import tokens
from starsift.jobs.outcome import log, require_parameters
from starsift.operators.keys import get_latest_texts
from starsift.operators.pairing import (
    MENTION_THRESHOLD,
    aggregate_per_review,
    unpivot_sql,
    aggregate_by,
)
from starsift.schemas import COMPLAINTS, KEY_COLUMNS, TOKEN_WEIGHTS
from starsift.scoring.linear import (
    BIAS,
    LinearSentimentScorer,
    LinearTopicScorer,
    extract_sentiment_features,
)
from starsift.session import cached, materialize
from starsift.sources.catalog import open_table
from starsift.sources.table import Table

# Oversize the feature space to limit hash collisions, up to a cap the fit can handle; beyond it, collisions increase.
_FEATURES_PER_TOKEN = 32
_MAX_FEATURES = 1 << 18
_AUC_BINS = 10_000
_MAX_CONCURRENT_FITS = 6


@dataclass(frozen=True)
class TrainingResult:
    """A saved model's ``predictions`` and ``quality`` metrics on the held-out reviews.

    Both are also written as side tables with these names at the model's location.
    """

    predictions: DataFrame
    quality: DataFrame


def train_sentiment_model(
    reviews: DataFrame,
    sentiment: DataFrame,
    *,
    model: str,
    held_out_from: datetime.date | str,
) -> TrainingResult:
    """Fit a ridge regression that predicts a review's mean stored sentiment score from negation-aware tokens.

    Reports the held-out mean absolute error, along with that of a baseline that always predicts the training mean.
    """
    require_parameters(model=model, held_out_from=held_out_from)
    spark = reviews.sparkSession
    train_df, test_df = _split_train_test(
        reviews,
        aggregate_per_review(sentiment, "avg(sentiment_score) AS label"),
        held_out_from,
    )
    labelled_df = train_df.filter("label IS NOT NULL")
    label_mean = labelled_df.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    hashed = _HashedExamples(
        labelled_df.select(
            extract_sentiment_features(F.col("review")).alias("words"), "label"
        )
    )
    weights = [*np.zeros(hashed.size), label_mean]
    if hashed.has_tokens:
        ridge = LinearRegression(
            featuresCol="unit", regParam=0.01, solver="l-bfgs", maxIter=20, tol=1e-3
        )
        normalised_df = Normalizer(inputCol="features", outputCol="unit").transform(
            hashed.vectors
        )
        with cached(normalised_df.drop("features")) as unit_vectors_df:
            fitted_model = ridge.fit(unit_vectors_df)
        weights = [*fitted_model.coefficients.toArray(), fitted_model.intercept]
    model_table = hashed.save(model, {"sentiment_score": weights})

    scored_df = LinearSentimentScorer.load(spark, model)(test_df).withColumnRenamed(
        "sentiment_score", "predicted_score"
    )
    predictions_df = _write_side_table(
        model_table,
        "predictions",
        scored_df.select("market", "id", "predicted_score", "label"),
    )
    metrics_df = predictions_df.agg(
        F.count("label").alias("labelled_reviews"),
        F.avg(F.abs(F.col("predicted_score") - F.col("label"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(label_mean - F.col("label"))).alias("baseline_error"),
    )
    return _save_training_result(model_table, predictions_df.drop("label"), metrics_df)


def train_topic_model(
    reviews: DataFrame,
    scores: DataFrame,
    *,
    model: str,
    held_out_from: datetime.date | str,
    labels: Sequence[str] = COMPLAINTS,
) -> TrainingResult:
    """Fit one logistic regression per label to predict from a review's distinct tokens whether it mentions the label.

    Reports the held-out ROC AUC for each label. A label that lacks either positive or negative examples
    gets an intercept-only model.
    """
    require_parameters(model=model, held_out_from=held_out_from)
    spark = reviews.sparkSession
    target_cols = [f"is_{label}" for label in labels]
    targets_df = aggregate_per_review(
        scores,
        *(
            f"double(max(`{label}`) >= {MENTION_THRESHOLD}) AS is_{label}"
            for label in labels
        ),
    )
    train_df, test_df = _split_train_test(reviews, targets_df, held_out_from)
    labelled_df = train_df.dropna(how="all", subset=target_cols)
    counts_df = labelled_df.selectExpr(
        *(
            f"array(count_if({name} = 1), count_if({name} = 0)) AS {name}"
            for name in target_cols
        )
    )
    class_counts = counts_df.first()
    hashed = _HashedExamples(
        labelled_df.select(tokens(F.col("review")).alias("words"), *target_cols)
    )

    def fit(target_col: str) -> Sequence[float]:
        positives, negatives = class_counts[target_col]
        if not (hashed.has_tokens and positives and negatives):
            return [*np.zeros(hashed.size), math.log((positives + 1) / (negatives + 1))]
        logistic = LogisticRegression(
            labelCol=target_col, family="binomial", regParam=0.01, maxIter=20, tol=1e-3
        )
        fitted_model = logistic.fit(
            hashed.vectors.filter(F.col(target_col).isNotNull())
        )
        return [*fitted_model.coefficients.toArray(), fitted_model.intercept]

    # Run the fits concurrently, since they are independent and each waits on many short Spark jobs.
    with cached(hashed.vectors), ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), target_col)
            for target_col in target_cols
        ]
        weights = {
            label: future.result()
            for label, future in zip(labels, futures, strict=True)
        }
    model_table = hashed.save(model, weights)

    scored_df = LinearTopicScorer.load(spark, model)(
        test_df, topics_from_columns(labels)
    )
    label_exprs = (
        f"'{label}', scores[{index}], is_{label}" for index, label in enumerate(labels)
    )
    unpivoted_df = scored_df.selectExpr(
        "market", "id", unpivot_sql("label, probability, positive", label_exprs)
    )
    predictions_df = _write_side_table(model_table, "predictions", unpivoted_df)
    return _save_training_result(
        model_table, predictions_df.drop("positive"), area_under_curve(predictions_df)
    )


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC per ``label`` from the ``probability`` and ``positive`` (1 or 0) columns.

    Uses a fine-grained histogram of the probabilities to avoid sorting all of a label's rows in one task.
    """
    histogram_df = aggregate_by(
        predictions.selectExpr("*", f"floor(probability * {_AUC_BINS}) AS bin"),
        ["label", "bin"],
        "count_if(positive = 1) AS positives",
        "count_if(positive = 0) AS negatives",
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("label").orderBy("bin"))
        - F.col("negatives") / 2
    )
    return aggregate_by(
        histogram_df.withColumn("beaten", negatives_below),
        ["label"],
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        "try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives)) AS area_under_curve",
    )


def _split_train_test(
    reviews: DataFrame, labels: DataFrame, cutoff: datetime.date | str
) -> tuple[DataFrame, DataFrame]:
    """Left-join labels to each review's latest text, then split into train (before ``cutoff``) and test sets."""
    is_train = F.col("date") < parse_day(cutoff).isoformat()
    examples_df = materialize(
        get_latest_texts(reviews.filter(review_day().isNotNull())).join(
            labels, KEY_COLUMNS, "left"
        ),
        "examples",
    )
    return examples_df.filter(is_train), examples_df.filter(~is_train)


class _HashedExamples:
    """Training examples with their ``words`` hashed into binary feature ``vectors``."""

    def __init__(self, examples: DataFrame):
        self._tokens = materialize(
            examples.selectExpr("explode_outer(words) AS token").dropna().distinct(),
            "tokens",
        )
        vocab_size = self._tokens.count()
        self.has_tokens = vocab_size > 0
        self.size = min(_FEATURES_PER_TOKEN * vocab_size + 1, _MAX_FEATURES)
        self._hashing = HashingTF(
            inputCol="words", outputCol="features", numFeatures=self.size, binary=True
        )
        self.vectors = self._hashing.transform(examples).drop("words")

    def save(self, location: str, weights: Mapping[str, Sequence[float]]) -> Table:
        """Write each token's weight per label, given each label's feature weights followed by its bias."""
        spark = self._tokens.sparkSession
        hashed_tokens_df = self._hashing.transform(
            self._tokens.withColumn("words", F.array("token"))
        )
        features_df = hashed_tokens_df.select(
            "token", F.unwrap_udt("features")["indices"][0].alias("feature")
        )
        features_df = features_df.union(
            spark.range(1).select(F.lit(BIAS), F.lit(self.size))
        )
        feature_weights = pa.table(
            {
                "feature": np.arange(self.size + 1),
                "weights": list(zip(*weights.values(), strict=True)),
            }
        )
        label_weights = F.explode(
            F.map_from_arrays(F.lit(list(weights)), "weights")
        ).alias("label", "weight")
        token_weights_df = features_df.join(
            spark.createDataFrame(feature_weights), "feature"
        ).select("token", label_weights)
        table = open_table(spark, location)
        table.replace(token_weights_df.select(*TOKEN_WEIGHTS.names))
        return table


def _write_side_table(model: Table, name: str, df: DataFrame) -> DataFrame:
    side_table = model.side_table(name)
    side_table.replace(df)
    return side_table.read()


def _save_training_result(
    model: Table, predictions: DataFrame, metrics: DataFrame
) -> TrainingResult:
    saved_metrics_df = _write_side_table(model, "quality", metrics)
    for row in saved_metrics_df.collect():
        log.info("held-out quality of %s: %s", model.location, row.asDict())
    return TrainingResult(predictions, saved_metrics_df)
