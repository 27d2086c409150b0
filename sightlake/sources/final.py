"""Storage for the final table: size-bounded Parquet partitions, sorted by source within each file.

New ids are appended, and a row never moves from the partition it was first written to. Updates
therefore rewrite only the affected partitions, and each id is still stored exactly once no matter
where a job is interrupted.
"""

import math
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators import id_filter
from sightlake.runtime import COMPACT_PARQUET, broadcast_if_small
from sightlake.schema import STORED_COLUMNS, STORED_SCHEMA
from sightlake.sources import filesystem
from sightlake.sources.tables import empty_dataframe

ROWS_PER_PART = 4_000_000

# ``generation`` is the stage generation a row came from, or null. It is hidden from SQL readers.
_SCHEMA = f"{STORED_SCHEMA}, generation int, part int"
# The latest partition accepts appends while it is below the byte limit. A partition is compacted
# once it has more than ``_OPEN_FILES`` files.
_OPEN_PARTITION_MAX_BYTES = 128 * 1024**2
_OPEN_FILES = 64


@dataclass(frozen=True)
class FinalTable:
    """The final table, identified by its storage folder and catalog table name."""

    spark: SparkSession
    folder: str
    table: str

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read rows with their ``generation`` and ``part``, pruning to ``partition_ids`` if given."""
        df = self.spark.read.schema(_SCHEMA).parquet(self.folder)
        if partition_ids is None:
            return df
        return df.filter(
            f"part IN ({', '.join(map(str, partition_ids))})"
            if partition_ids
            else "false"
        )

    def parts(self) -> set[int]:
        """Return the ids of the existing partitions."""
        return {
            int(path.rpartition("=")[2])
            for path in filesystem.glob(self.spark, self.folder, "part=*")
        }

    def append(self, detections: DataFrame) -> None:
        """Append rows whose ids are not yet stored. Existing rows are rewritten only for compaction."""
        rows_per_task = dict(detections.groupBy(spark_partition_id()).count().collect())
        num_partitions = math.ceil(sum(rows_per_task.values()) / ROWS_PER_PART)
        if not num_partitions:
            return
        latest_id = max(self.parts(), default=0)
        has_capacity = (
            num_partitions == 1
            and filesystem.size(self.spark, self._path(latest_id))
            < _OPEN_PARTITION_MAX_BYTES
        )
        if "generation" not in detections.columns:
            detections = with_sql_columns(detections, generation="int(NULL)")
        # When shuffling, hash by source and frame range to colocate nearby frames and avoid skew.
        skip_shuffle = _can_balance_round_robin(rows_per_task, num_partitions)
        key_expr = (
            "spark_partition_id()"
            if skip_shuffle
            else "xxhash64(source_id, frame_number div 1024)"
        )
        offset_expr = f"int(pmod({key_expr}, {num_partitions}))"
        partitioned_df = with_sql_columns(
            detections,
            part=f"{latest_id if has_capacity else latest_id + 1} + {offset_expr}",
        )
        self._write(partitioned_df, "append", gather=not skip_shuffle)
        if has_capacity and self._is_scattered(latest_id):
            self._write(self.read([latest_id]), "overwrite", gather=True)

    def update(self, updates_df: DataFrame, partition_ids: Collection[int]) -> None:
        """Replace existing rows with ``updates_df``, whose ``part`` values must be in ``partition_ids``.

        Unchanged rows are written by the tasks that read them, avoiding a shuffle.
        """
        if not partition_ids:
            return
        existing_df = self.read(partition_ids)
        gather = any(map(self._is_scattered, partition_ids))
        merged_df = _exclude_matching_ids(
            id_filter.filter_possible_matches(existing_df, updates_df), updates_df
        ).unionByName(updates_df)
        merged_df = merged_df if gather else merged_df.hint("rebalance", "part")
        self._write(
            id_filter.filter_definite_misses(existing_df, updates_df).unionByName(
                merged_df
            ),
            "overwrite",
            gather,
        )

    def remove(self, deletes_df: DataFrame) -> None:
        """Delete rows by ``detection_id`` and ``part``. ``deletes_df`` must be stored outside this table."""
        if partition_ids := get_partition_ids(deletes_df):
            remaining_df = _exclude_matching_ids(self.read(partition_ids), deletes_df)
            empty_partition_ids = partition_ids - get_partition_ids(remaining_df)
            self._write(remaining_df, "overwrite", gather=True)
            for partition_id in empty_partition_ids:
                empty_dataframe(self.spark, STORED_SCHEMA).write.parquet(
                    self._path(partition_id), mode="overwrite"
                )
            self.spark.catalog.refreshTable(self.table)

    def recover(self) -> None:
        """Restore missing partitions from Spark's staging directory after an interrupted overwrite."""
        for staged_path in filesystem.glob(
            self.spark, self.folder, ".spark-staging-*/part=*"
        ):
            target_path = f"{self.folder}/{staged_path.rpartition('/')[2]}"
            if not filesystem.exists(self.spark, target_path):
                filesystem.rename(self.spark, staged_path, target_path)

    def merged_loads(self, generation: int) -> filesystem.FolderSeries:
        """Return the empty markers that track the last load merged from a stage generation."""
        return filesystem.FolderSeries(
            self.spark, f"{self.folder}/_merged/{generation}", "load-"
        )

    def _is_scattered(self, partition_id: int) -> bool:
        return (
            len(filesystem.glob(self.spark, self._path(partition_id), "part-*"))
            > _OPEN_FILES
        )

    def _write(self, df: DataFrame, mode: str, gather: bool) -> None:
        df = df.selectExpr(*STORED_COLUMNS, "generation", "part")
        (
            (df.hint("rebalance", "part") if gather else df)
            .sortWithinPartitions("part", "source_id", "frame_number")
            .write.partitionBy("part")
            .options(partitionOverwriteMode="dynamic", **COMPACT_PARQUET)
            .parquet(self.folder, mode=mode)
        )
        self.spark.catalog.refreshTable(self.table)

    def _path(self, partition_id: int) -> str:
        return f"{self.folder}/part={partition_id}"


def get_partition_ids(df: DataFrame) -> set[int]:
    """Return the distinct partition ids of the given final table rows."""
    return {row.part for row in df.select("part").distinct().collect()}


def _exclude_matching_ids(existing_df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    return existing_df.join(
        broadcast_if_small(exclude_df.select("detection_id")), "detection_id", "anti"
    )


def _can_balance_round_robin(
    rows_per_task: dict[int, int], num_partitions: int
) -> bool:
    """Check whether assigning whole tasks round-robin keeps partitions near their target size."""
    rows_per_partition = Counter()
    for task_id, row_count in rows_per_task.items():
        rows_per_partition[task_id % num_partitions] += row_count
    return (
        max(rows_per_task.values()) <= ROWS_PER_PART
        and max(rows_per_partition.values()) <= 1.5 * ROWS_PER_PART
    )
