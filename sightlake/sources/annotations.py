"""Parquet storage for annotated frames, partitioned by detection run.

A later run supersedes all earlier frames of the sources it processed; other sources are unaffected.
Versions are resolved at read time, so the cost of a run depends only on the media it processes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import with_sql_columns
from sightlake.functions.naming import output_name
from sightlake.operators.detection import with_labels
from sightlake.runtime import broadcast_if_small, materialize, written
from sightlake.schema import SOURCE_COLUMNS
from sightlake.sources.filesystem import FolderSeries

# A frame can be many megabytes, and by default Parquet buffers 100 rows before checking page size.
LARGE_VALUE_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "2",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary#pixels": "false",
    "parquet.column.statistics.enabled#pixels": "false",
}


def with_output_columns(annotated_df: DataFrame, frame_step: int) -> DataFrame:
    """Add the ``labels``, ``output_name`` and ``output_position`` columns to annotated frames."""
    return with_sql_columns(
        with_labels(annotated_df),
        output_name=output_name(),
        output_position=f"int(frame_number div {frame_step})",
    )


@dataclass(frozen=True)
class AnnotationStore:
    """Storage for annotated images and sampled video frames, with their bounding boxes."""

    spark: SparkSession
    folder: str

    def write(self, annotated_df: DataFrame, frame_step: int) -> DataFrame:
        """Write and commit one run's annotated frames, and return the stored rows."""
        run_no = self._runs.unused()
        frames_df = with_output_columns(annotated_df, frame_step)
        stored_df = written(
            frames_df, self._runs.folder(run_no), **LARGE_VALUE_PARQUET_OPTIONS
        )
        self._runs.commit(run_no)
        return stored_df

    def read(self) -> DataFrame:
        """Return the frames from the latest committed run for each source."""
        committed_runs = [
            n for n in range(1, self._runs.unused()) if self._runs.is_committed(n)
        ]
        if not committed_runs:
            raise FileNotFoundError(f"There are no annotated frames at {self.folder}")
        reader = self.spark.read.option("basePath", self.folder)
        frames_df = reader.parquet(*map(self._runs.folder, committed_runs)).filter(
            "frames_read > 0"
        )
        if len(committed_runs) > 1:
            version_keys = [*SOURCE_COLUMNS, "run_no"]
            latest_run_expr = (
                f"max(run_no) OVER (PARTITION BY {', '.join(SOURCE_COLUMNS)})"
            )
            versions_df = with_sql_columns(
                frames_df.select(*version_keys).distinct(), newest=latest_run_expr
            )
            superseded_df = materialize(versions_df.filter("run_no < newest"))
            frames_df = frames_df.join(
                broadcast_if_small(superseded_df), version_keys, "anti"
            )
        return frames_df.drop("run_no", "frames_read", "fault")

    @property
    def _runs(self) -> FolderSeries:
        return FolderSeries(self.spark, self.folder, "run_no=")
