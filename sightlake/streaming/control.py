"""Trigger, checkpoint and state store configuration for starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sightlake.sources.snapshots import Snapshots

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each state partition writes files in every micro-batch, which dominates the cost of a small report.
_REPORT_PARTITIONS = 4


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger for a streaming query.

    With an ``interval`` such as '10 seconds', the query runs until stopped. Otherwise it processes
    the available data and terminates. In both cases, reusing ``checkpoint`` resumes the query.
    ``state_partitions`` cannot change after the first start; for large state it defaults to the
    session's shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with this schedule's checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_report(self, report_df: DataFrame, output: Snapshots) -> StreamingQuery:
        """Run a small aggregation in complete mode, writing a snapshot after each micro-batch."""
        writer = report_df.writeStream.outputMode("complete")
        num_partitions = self.state_partitions or _REPORT_PARTITIONS
        with _temporary_conf(
            report_df.sparkSession, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
        ):
            return self.start(
                writer.foreachBatch(lambda batch_df, _: output.write(batch_df))
            )

    def start_updates(
        self, aggregate_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run an unbounded aggregation in update mode, passing changed rows to ``write_batch``.

        State is stored in RocksDB instead of on the heap, unless the session configures otherwise.
        """
        spark = aggregate_df.sparkSession
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONF.items()
        }
        if self.state_partitions:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        with _temporary_conf(spark, settings):
            return self.start(
                aggregate_df.writeStream.outputMode("update").foreachBatch(write_batch)
            )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Queries copy it at startup, so restoring it is safe."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
