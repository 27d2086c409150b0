"""Helpers for materializing intermediate results in shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length

from sightlake.sources import filesystem

Materializer = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES = 32 * 1024**2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows expand to about 8x their Parquet size during a sort. This size sorts without spilling.
_ROW_GROUP_BYTES = 32 * 1024**2
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
COMPACT_PARQUET = {"compression": "zstd", "parquet.block.size": str(_ROW_GROUP_BYTES)}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sightlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = filesystem.resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def written(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back, enabling downstream column pruning."""
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared directory. It is not cleaned up automatically."""
    return _write_and_clean_shuffle(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str, **options: str
) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results as tables, all deleted on exit."""
    with temporary_folder(spark, label) as folder:
        yield lambda rows: _write_and_clean_shuffle(
            rows, f"{folder}/{uuid.uuid4().hex}", **options
        )


def _write_and_clean_shuffle(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write a table and clean up its shuffle files, which are no longer needed after the write."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(rows, folder, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so tasks can sort in memory, unless it is already set."""
    if spark.conf.get(_MAX_PARTITION_BYTES_CONF, None):
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_CONF, _ROW_GROUP_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_PARTITION_BYTES_CONF)


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a materialized table and return whether its estimated size is within the broadcast limit.

    The estimate assumes numeric, numeric array, string or binary columns.
    """
    size_fns = {
        "string": octet_length,
        "binary": octet_length,
        "array": lambda name: 8 * array_size(name),
    }
    column_sizes = [
        coalesce(size_fn(name), lit(0))
        for name, dtype in df.dtypes
        if (size_fn := size_fns.get(dtype.partition("<")[0]))
    ]
    row_bytes = sum(column_sizes, lit(16 * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the limit."""
    return broadcast(df) if is_broadcastable(df) else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
