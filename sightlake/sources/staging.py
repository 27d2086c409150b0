"""Read, write and validate the staging CSV files that pass detection records to the load step.

A batch run adds a ``run_no=<number>`` folder, and a camera stream adds a ``stream=<id>`` folder with
one subfolder per micro-batch. Rows are ordered by file path, then by position within the file. This
order is the tiebreaker when deduplicating ids.
"""

import logging
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import aggregate_by
from sightlake.operators.staging_files import (
    REQUIRED_COLUMNS,
    check_columns,
    evaluate_quality_gate,
    read_records,
)
from sightlake.runtime import repartition_if_small
from sightlake.schema import RECORD_COLUMNS, RECORD_TYPES, MissingColumnsError, to_ddl
from sightlake.sources import filesystem
from sightlake.sources.csv_files import CsvFiles, list_file_paths
from sightlake.sources.csv_format import READ_OPTIONS, WRITE_OPTIONS

log = logging.getLogger(__name__)

# Folder for run summaries. Readers of the staging folder skip underscore-prefixed names.
RUN_METADATA_DIR = "_runs"


class StagingError(ValueError):
    """Raised when staging data fails the quality gate; ``verdict`` holds the reason."""

    def __init__(self, path: str, verdict: str, detail: str = ""):
        self.verdict = verdict
        super().__init__(
            f"Staging at {path} does not pass: {verdict} {detail}".rstrip()
        )


def write_staging(records: DataFrame, folder: str, append: bool = False) -> None:
    """Write records as UTF-8 CSV with a header, overwriting earlier runs unless ``append`` is set.

    A run with no records writes no data file.
    """
    spark = records.sparkSession
    if not append:
        check_replaceable(spark, folder)
    run_no = filesystem.FolderSeries(spark, folder, "run_no=").unused() if append else 1
    (
        records.selectExpr(*RECORD_COLUMNS, f"'{run_no:08d}' AS run_no")
        .write.partitionBy("run_no")
        .options(header=True, partitionOverwriteMode="static", **WRITE_OPTIONS)
        .csv(folder, mode="append" if append else "overwrite")
    )


def write_micro_batch(
    records: DataFrame, folder: str, stream_id: str, batch_id: int
) -> None:
    """Write a micro-batch to staging idempotently; a retry overwrites only that batch's partition."""
    (
        records.selectExpr(
            "*", f"'{stream_id}' AS stream", f"'{batch_id:012d}' AS batch"
        )
        .write.partitionBy("stream", "batch")
        .options(header=True, partitionOverwriteMode="dynamic", **WRITE_OPTIONS)
        .csv(folder, mode="overwrite")
    )


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains anything other than staging output from earlier runs."""
    filesystem.check_replaceable(
        spark, folder, "run_no=*", "stream=*", ".spark-staging-*", RUN_METADATA_DIR
    )


def read_staging(
    spark: SparkSession, path: str, skip_invalid: bool = False
) -> DataFrame:
    """Read the file at ``path``, or all files under it, using ``parse_staging_files``."""
    return parse_staging_files(CsvFiles.read(spark, path), skip_invalid)


def parse_staging_files(files: CsvFiles, skip_invalid: bool = False) -> DataFrame:
    """Return the record columns as strings, resolved by each file's header, plus ``FILE_ORDER``.

    Raises if a header is missing columns. With ``skip_invalid``, the file is logged and skipped.
    """
    invalid_df = files.lacking(RECORD_COLUMNS).filter("size(missing) > 0")
    invalid_count, first_invalid = invalid_df.selectExpr(
        "count(*)", "min(struct(_file, missing))"
    ).first()
    if invalid_count:
        _warn_refused(invalid_count, first_invalid[0])
        if not skip_invalid:
            raise MissingColumnsError(first_invalid.missing)
    return files.columns(RECORD_COLUMNS)


def read_typed_staging(
    spark: SparkSession, folder: str, types: Mapping[str, str] = RECORD_TYPES
) -> DataFrame:
    """Read staging files written by this library with a typed schema and no cleaning."""
    reader = spark.read.options(header=True, recursiveFileLookup=True, **READ_OPTIONS)
    return reader.csv(folder, to_ddl(types))


def string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return to_ddl(dict.fromkeys(columns, "string"))


def validate_staging(spark: SparkSession, path: str) -> int:
    """Run the quality gate and return the record count, or raise ``StagingError`` if any file fails."""
    paths = list_file_paths(spark, path) if filesystem.exists(spark, path) else []
    if not paths:
        raise StagingError(path, "no_file")
    files = CsvFiles.read(spark, path)
    file_stats_df = (
        spark.createDataFrame(pa.table({"_file": paths}))
        .join(files.lacking(REQUIRED_COLUMNS), "_file", "left")
        .join(
            aggregate_by(files.records, ["_file"], data_rows="count(*) - 1"),
            "_file",
            "left",
        )
        .selectExpr("_file AS file_path", "true AS present", "missing", "data_rows")
    )
    failure_expr = "IF(verdict = 'ok', NULL, struct(file_path, verdict, coalesce(missing_columns, '')))"
    first_failure, record_count = (
        evaluate_quality_gate(file_stats_df)
        .selectExpr(f"min({failure_expr})", "sum(data_rows)")
        .first()
    )
    if first_failure:
        raise StagingError(*first_failure)
    log.info("Staging at %s passes with %d records", path, record_count)
    return record_count


def read_station_files(files_df: DataFrame) -> DataFrame:
    """Parse records from a table of files, each with its own header, and log rejected files."""
    invalid_paths_df = check_columns(files_df).selectExpr(
        "IF(accepted, NULL, file_path) AS path"
    )
    invalid_count, example_path = invalid_paths_df.selectExpr(
        "count(path)", "min(path)"
    ).first()
    if invalid_count:
        _warn_refused(invalid_count, example_path)
    return read_records(repartition_if_small(files_df))


def _warn_refused(count: int, example_path: str) -> None:
    log.warning(
        "Refused %d staging files that lack record columns, such as %s",
        count,
        example_path,
    )
