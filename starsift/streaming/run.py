"""Start streaming queries and make their table writes idempotent."""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.jobs.outcome import require_parameters
from starsift.session import temporary_config, temporary_tuning_defaults
from starsift.sources.files import Location
from starsift.sources.table import IdempotencyKey

# State grows unbounded without a watermark, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRunner:
    """Run a streaming query with a ``checkpoint`` location and an optional trigger interval.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available input and stops. Restarting
    with the same checkpoint resumes it. ``state_partitions`` defaults to the session's shuffle partition
    count and cannot change after the first start.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def __post_init__(self):
        require_parameters(checkpoint=self.checkpoint)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. It copies the session config at startup, so overrides are only set during this call."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _START_LOCK:
            stream_config = {
                name: spark.conf.get(name, None) or value
                for name, value in _STATE_DEFAULTS.items()
            }
            if self.state_partitions:
                stream_config["spark.sql.shuffle.partitions"] = str(
                    self.state_partitions
                )
            with temporary_tuning_defaults(spark), temporary_config(
                spark, stream_config
            ):
                return (
                    writer.option("checkpointLocation", str(self.checkpoint))
                    .trigger(**trigger)
                    .start()
                )

    def each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, IdempotencyKey], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its idempotency key.

        After a crash, the last batch is replayed with the same key.
        """
        spark = stream_df.sparkSession
        checkpoint = Location(spark, self.checkpoint)

        def process_with_idempotency_key(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(checkpoint.read("metadata"))["id"]
            process_batch(
                batch_df, IdempotencyKey(f"stream {stream_id}", str(batch_id))
            )

        return self.start(
            spark,
            stream_df.writeStream.outputMode(mode).foreachBatch(
                process_with_idempotency_key
            ),
        )
