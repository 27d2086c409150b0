"""Batch and streaming readers for Parquet tables stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table."""
    return spark.read.parquet(table_path(data_dir, name))


def file_stream(
    spark: SparkSession, schema: str, max_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, overriding Spark's one-week default.

    With ``max_bytes``, a backlog is processed in micro-batches of roughly that size.
    """
    rate_limit_options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.schema(schema).options(
        maxFileAge="36500d", **rate_limit_options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, picking up new files as they arrive."""
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return file_stream(spark, schema, max_bytes).parquet(
        f"{parent}{separator}{{{name}}}"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the table as a stream with an explicit schema."""
    return stream_parquet(spark, table_path(data_dir, name), schema)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
