"""A Parquet sink for streaming aggregates that are too large to rewrite in every micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import with_sql_columns
from sightlake.sources.filesystem import FolderSeries
from sightlake.sources.tables import empty_dataframe


@dataclass(frozen=True)
class KeyedOutput:
    """Merge-on-read sink that writes only changed keys; a key's latest rows supersede older ones.

    Every ``whole_every``-th batch is compacted into a full snapshot, so a read scans at most that
    many folders.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    whole_every: int = 32

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. Use as the ``foreachBatch`` callback in update mode."""
        version = batch_id + 1
        if self._series.is_committed(version):
            # Spark only commits the query's state if the batch is evaluated.
            updates_df.write.format("noop").mode("overwrite").save()
            return
        if version % self.whole_every == 0:
            history_df = with_sql_columns(updates_df, batch=f"{version}L").unionByName(
                self._history(version - 1)
            )
            updates_df = self._newest(history_df)
        updates_df.write.parquet(self._series.folder(version), mode="overwrite")
        self._series.commit(version)

    def read(self) -> DataFrame:
        """Read the result as of the last committed micro-batch."""
        return self._newest(self._history(self._series.latest()))

    @property
    def _series(self) -> FolderSeries:
        return FolderSeries(self.spark, self.folder, "batch=")

    def _history(self, version: int) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not version:
            return empty_dataframe(self.spark, schema)
        folders = map(
            self._series.folder,
            range(max(version - version % self.whole_every, 1), version + 1),
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch DESC)"
        )
        return (
            with_sql_columns(history_df, age=rank_expr)
            .filter("age = 1")
            .drop("age", "batch")
        )
