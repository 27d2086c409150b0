"""A versioned Parquet table that is replaced atomically, so readers never see a partial write.

Spark cannot overwrite files that a query is reading, and a failed overwrite loses data, so each
version is written to a new folder. Older snapshots are retained for in-flight readers; cleaning
them up is left to the storage administrator.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sightlake.sources import filesystem


@dataclass(frozen=True)
class Snapshots:
    """Versioned snapshots of a single table, stored under ``root``."""

    spark: SparkSession
    root: str

    def version(self) -> int:
        """Return the current snapshot version, or 0 if there is none."""
        return self._series.latest()

    def location(self) -> str:
        """Return the path of the current snapshot."""
        return self._series.folder(self.version())

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.parquet(self.location())

    def write(self, df: DataFrame) -> None:
        """Write ``df`` as the next snapshot. It may be derived from the current one."""
        next_version = self._series.unused()
        df.write.parquet(self._series.folder(next_version))
        self._series.commit(next_version)

    @property
    def _series(self) -> filesystem.FolderSeries:
        return filesystem.FolderSeries(self.spark, self.root, "snapshot-")
