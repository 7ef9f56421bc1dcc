"""Spark session configuration and the shared directory for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Performance settings the query plans rely on. They never affect results, and existing session values take precedence.
TUNING_DEFAULTS = {
    # Split skewed partitions even if the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the skew thresholds: scoring and writing text cost far more per byte than the defaults assume.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Let AQE resize the output partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM never JIT-compiles larger methods, so such stages run faster without whole-stage code generation.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("starsift").config(
        map={"spark.ui.enabled": "false", **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_tuning_defaults(spark)
    return spark


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply the ``TUNING_DEFAULTS`` that are not already set on the session."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_config(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_tuning_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the ``TUNING_DEFAULTS`` that are not already set on the session."""
    return temporary_config(
        spark,
        {
            key: value
            for key, value in TUNING_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        },
    )


def register_pickle_by_value() -> None:
    """Pickle the library's Python task functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they are computed once and survive executor loss."""
    location = new_scratch_location(rows.sparkSession, prefix)
    with temporary_tuning_defaults(rows.sparkSession):
        rows.write.partitionBy(*partition_by).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. If an executor is lost, Spark recomputes its partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
