"""The ledger: a Parquet table of all detection ids ever loaded, appended to by each load."""

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, from_json

from sightlake.functions.expressions import aggregate_by
from sightlake.functions.naming import has_extension
from sightlake.runtime import materialize
from sightlake.sources import filesystem
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.tables import empty_dataframe
from sightlake.sources.task_files import list_files, read_file

log = logging.getLogger(__name__)

# Key of the id array in a JSON checkpoint file.
CHECKPOINT_KEY = "processed_detection_ids"

_SCHEMA = "detection_id string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


@dataclass(frozen=True)
class Ledger:
    """A persistent set of ids. Duplicates are tolerated in storage, so appends are safe to retry."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return the recorded ids, or an empty DataFrame if the ledger does not exist."""
        location = self._location()
        if not filesystem.exists(self.spark, location):
            return empty_dataframe(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(location)

    def size(self) -> int:
        """Return the ledger's size in bytes."""
        return filesystem.size(self.spark, self._location())

    def note(self, detections: DataFrame) -> None:
        """Append the ids of the given detections."""
        ids_df = detections.select("detection_id").hint("rebalance")
        ids_df.write.parquet(self._location(), mode="append")

    def replace(self, detections: DataFrame) -> None:
        """Atomically replace the ledger with the distinct ids of the given detections.

        Each file holds a sorted range of ids, so a point lookup reads a single file.
        """
        self._versions.write(
            detections.select("detection_id").distinct().orderBy("detection_id")
        )

    def compact(self) -> None:
        """Compact the small files left by individual loads and deduplicate the ids."""
        self.replace(self.read())

    def import_checkpoints(self, files_df: DataFrame) -> DataFrame:
        """Import ids from JSON checkpoint files, given as ``file_path`` and ``content`` columns.

        Returns every id now in the ledger, with an ``is_new`` flag and the number of ``files`` listing it.
        Missing files are skipped; corrupt files are logged and skipped.
        """
        parsed_df = parse_checkpoints(files_df)
        corrupt_paths_df = parsed_df.selectExpr("IF(corrupt, file_path, NULL) AS path")
        corrupt_count, example_path = corrupt_paths_df.selectExpr(
            "count(path)", "min(path)"
        ).first()
        if corrupt_count:
            log.warning(
                "Ignored %d corrupt checkpoint files, such as %s",
                corrupt_count,
                example_path,
            )

        checkpoint_ids_df = parsed_df.selectExpr(
            "explode(array_distinct(ids)) AS detection_id", "1 AS listed"
        )
        combined_df = checkpoint_ids_df.union(
            self.read().selectExpr("detection_id", "0 AS listed")
        )
        ids_df = materialize(
            aggregate_by(
                combined_df,
                ["detection_id"],
                is_new="min(listed) = 1",
                files="sum(listed)",
            )
        )
        self.note(ids_df.filter("is_new"))
        return ids_df

    @property
    def _versions(self) -> Snapshots:
        return Snapshots(self.spark, f"{self.folder}/_versions")

    def _location(self) -> str:
        """Return the current snapshot's path, or the root folder if the ledger was never replaced."""
        return self._versions.location() if self._versions.version() else self.folder


def read_checkpoint_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at ``path``, or all JSON files under it, as ``file_path`` and ``content``."""

    @arrow_udf("string")
    def read_content(paths: pa.Array) -> pa.Array:
        return pa.array(
            [
                read_file(file_path).decode(errors="replace")
                for file_path in paths.to_pylist()
            ],
            pa.string(),
        )

    root = filesystem.qualify_path(spark, path)
    files_df = spark.createDataFrame(list_files(root).select(["file_path"]))
    files_df = files_df.filter(
        expr(has_extension("file_path", ["json"])) | (col("file_path") == root)
    )
    return files_df.withColumn("content", read_content("file_path"))


def parse_checkpoints(files_df: DataFrame) -> DataFrame:
    """Parse each file into a ``corrupt`` flag and its ``ids``, keeping only JSON string values.

    Spark's parser stops after the first value and ignores trailing text. To detect it, the content
    is wrapped in an object that ends with the content's MD5 hash as a sentinel the parser must reach.
    """
    wrapped_json = expr(
        """concat('{"values":[', content, '],"end":"', md5(content), '"}')"""
    )
    schema = f"values array<struct<{CHECKPOINT_KEY}: array<variant>>>, end string, fault string"
    parsed_df = files_df.withColumn(
        "json", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    is_valid = """coalesce(
        json.fault IS NULL AND json.end = md5(content)
            AND size(json.values) = 1 AND get(json.values, 0) IS NOT NULL,
        false
    )"""
    string_ids_expr = f"filter(json.values[0].{CHECKPOINT_KEY}, item -> schema_of_variant(item) = 'STRING')"
    return parsed_df.selectExpr(
        "file_path",
        f"content IS NOT NULL AND NOT {is_valid} AS corrupt",
        f"IF({is_valid}, CAST({string_ids_expr} AS array<string>), NULL) AS ids",
    )
