"""Run checkpointed streams into a warehouse so that restarts neither lose nor duplicate rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caderneta.operators.lineage import scratch_scope
from caderneta.sources.warehouse import Warehouse

# Use RocksDB for state that grows with the data and would not fit in executor heap memory.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use few partitions for small, date-keyed state: each state partition writes a file per micro-batch.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}

# Takes a micro-batch and a batch ID that stays the same if Spark replays the batch.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries, storing checkpoints in the warehouse alongside the output tables.

    Without an ``interval``, a run processes the available data and stops. With one, such as
    '1 minute', it keeps running on a processing-time trigger.
    """

    warehouse: Warehouse
    interval: str | None = None

    def run(
        self,
        name: str,
        stream: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Pass each micro-batch to ``handler``, which must append with the batch ID or otherwise be idempotent."""
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            with scratch_scope(spark):
                handler(batch_df, f"{name}/{epoch_id}")

        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/_checkpoints/{name}")
            .foreachBatch(process_batch)
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
        )
        with _override_session_config(spark, settings or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _override_session_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A streaming query keeps the config it was started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
