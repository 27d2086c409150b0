"""Headerless CSV batches, one per source and window, exported for downstream tools.

Each task writes to its own subdirectory, as ``task-N/<batch name>``, with special characters
percent-encoded. A batch too large for one task is split across several subdirectories. This layout
produces many small files that are expensive to read, so the stage table does not use it.
"""

import logging
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_csv

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.naming import base_name, batch_name, percent_decode
from sightlake.runtime import materialize
from sightlake.schema import STORED_COLUMNS, STORED_SCHEMA
from sightlake.sources import filesystem
from sightlake.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS
from sightlake.sources.tables import empty_dataframe
from sightlake.sources.task_files import TaskFileSystem, shorten_file_name, list_files

log = logging.getLogger(__name__)


def write_batches(detections: DataFrame, folder: str) -> None:
    """Export stored detections as CSV batches, overwriting the existing batches in ``folder``.

    Spark's own writer only outputs an index of the subdirectories. Its overwrite mode clears the
    old batches before the tasks start, and its ``_SUCCESS`` file marks the export as complete.
    """
    root = filesystem.qualify_path(detections.sparkSession, folder)
    filesystem.check_replaceable(detections.sparkSession, root, "task-*", "index=*")

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem(root)
        task_dir = f"task-{TaskContext.get().partitionId():05d}"
        index_entry = {
            "index": "subfolders",
            "name": task_dir,
            "files": 0,
            "size_bytes": 0,
        }
        for name, chunks in groupby(
            _concat_lines_by_name(record_batches), itemgetter(0)
        ):
            path = f"{task_dir}/{shorten_file_name(quote(name, safe=',+='))}"
            index_entry["size_bytes"] += fs.write(
                path, (f"{text}\n".encode() for _, text in chunks)
            )
            index_entry["files"] += 1
        yield pa.RecordBatch.from_pylist([index_entry])

    csv_line = to_csv(expr(f"struct({', '.join(STORED_COLUMNS)})"), WRITE_OPTIONS)
    (
        detections.select(expr(f"{batch_name()} AS name"), csv_line.alias("line"))
        .hint("rebalance", "name")
        .sortWithinPartitions("name")
        .mapInArrow(
            write_partition,
            "index string, name string, files bigint, size_bytes bigint",
        )
        .write.partitionBy("index")
        .option("partitionOverwriteMode", "static")
        .parquet(root, mode="overwrite")
    )


def _concat_lines_by_name(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str]]:
    """Concatenate consecutive lines with the same name in each Arrow batch into ``(name, text)``."""
    for record_batch in record_batches:
        name_runs = pc.run_end_encode(record_batch["name"])
        lines = pa.ListArray.from_arrays(
            np.append(0, name_runs.run_ends), record_batch["line"].cast("string")
        )
        yield from zip(
            name_runs.values.to_pylist(), pc.binary_join(lines, "\n").to_pylist()
        )


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches, adding the ``batch_name``, ``file_path`` and ``file_size`` columns."""
    if not filesystem.exists(spark, folder):
        return empty_dataframe(
            spark,
            f"{STORED_SCHEMA}, batch_name string, file_path string, file_size long",
        )
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="batch_*", **READ_OPTIONS
    )
    # Spark percent-encodes the path a second time. Only shortened names are derived from row data.
    path_expr = percent_decode("_metadata.file_path")
    name_expr = f"coalesce({_batch_name_from_path(path_expr)}, {batch_name()})"
    return reader.csv(folder, STORED_SCHEMA).selectExpr(
        "*",
        f"{name_expr} AS batch_name",
        f"{path_expr} AS file_path",
        "_metadata.file_size",
    )


def batch_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct sources per batch. Sources with similar names can share a batch."""
    aggregations = {"batch_rows": "count(*)", "sources": "count(DISTINCT source_id)"}
    return aggregate_by(read_batches(spark, folder), ["batch_name"], **aggregations)


def batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count and byte size per batch file name, and log the totals."""
    counts_df = aggregate_by(
        read_batches(spark, folder), ["batch_name", "file_path"], records="count(*)"
    )
    listing_df = spark.createDataFrame(
        list_files(filesystem.qualify_path(spark, folder))
    )
    files_df = with_sql_columns(
        listing_df.filter(r"file_path RLIKE '/batch_[^/]*$'").join(
            counts_df, "file_path", "left"
        ),
        batch_name=f"coalesce(batch_name, {_batch_name_from_path('file_path')}, {base_name('file_path')})",
    )
    aggregations = {
        "records": "coalesce(sum(records), 0)",
        "size_bytes": "sum(size_bytes)",
    }
    inventory_df = materialize(aggregate_by(files_df, ["batch_name"], **aggregations))
    batch_count, record_count = inventory_df.selectExpr(
        "count(*)", "coalesce(sum(records), 0)"
    ).first()
    log.info("%s holds %d batches with %d records", folder, batch_count, record_count)
    return inventory_df


def _batch_name_from_path(path_expr: str) -> str:
    """Build a SQL expression for the batch name in a file path, or null if the name was shortened."""
    return f"IF({path_expr} RLIKE '~[0-9a-f]{{32}}~[^/]*$', NULL, {percent_decode(base_name(path_expr))})"
