"""Streaming load and merge of detections.

These queries deduplicate against the ledger of loaded ids. The ledger is shared with the batch
load, is stored in a table instead of executor state, and makes micro-batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators import id_filter
from sightlake.operators.cleaning import clean_detections, filter_new_records
from sightlake.operators.groups import keep_first
from sightlake.plans.merge import merge_rows
from sightlake.runtime import persisted, scratch_tables
from sightlake.sources.csv_files import FILE_ORDER, CsvFiles, with_split_metadata
from sightlake.sources.ledger import Ledger
from sightlake.sources.stage import StageTable
from sightlake.sources.staging import parse_staging_files
from sightlake.sources.tables import file_stream
from sightlake.sources.warehouse import Warehouse
from sightlake.streaming.control import Schedule


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of the staging CSV files under ``folder`` as input for ``start_load``.

    Files in a ``run_no=<number>`` folder form one delivery; any other file is a separate delivery.
    Each delivery must appear atomically, for example through a rename.
    """
    reader = file_stream(spark, "value string")
    return with_split_metadata(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def start_load(
    deliveries_df: DataFrame,
    stage: StageTable,
    ledger: Ledger,
    schedule: Schedule,
    skip_invalid: bool = False,
) -> StreamingQuery:
    """Clean each delivery separately and load each id from the first delivery where it is valid.

    Columns are resolved from each file's header. A file with missing columns fails the query,
    or is logged and skipped if ``skip_invalid`` is set.
    """
    delivery_keys = ["_lone_file", "run_no"]

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        df = with_sql_columns(
            parse_staging_files(CsvFiles.from_lines(lines_df), skip_invalid),
            run_no=_run_no_expr("_file"),
        )
        df = with_sql_columns(df, _lone_file="IF(run_no IS NULL, _file, '')")
        cleaned_df = clean_detections(df, FILE_ORDER, delivery_keys)
        load_new_records(
            keep_first(cleaned_df, ["detection_id"], delivery_keys).drop("_lone_file"),
            stage,
            ledger,
        )

    return schedule.start(deliveries_df.writeStream.foreachBatch(load_batch))


def load_new_records(cleaned_df: DataFrame, stage: StageTable, ledger: Ledger) -> None:
    """Append any rows not already loaded to the stage table and record their ids in the ledger."""
    stage.recover(ledger)
    with persisted(cleaned_df), scratch_tables(stage.spark, "arrivals") as materialize:
        loaded_ids_df = id_filter.prefilter_by_ids(
            ledger.read(), cleaned_df, cleaned_df.count()
        )
        new_df = materialize(filter_new_records(cleaned_df, loaded_ids_df))
        if not new_df.isEmpty():
            stage.append(new_df, ledger)


def read_stage_with_run_no(stage: StageTable) -> DataFrame:
    """Read the staged rows with the ``run_no`` of their delivery, or null if there is none."""
    return with_sql_columns(stage.read(), run_no=_run_no_expr("_metadata.file_path"))


def start_merge(
    staged_df: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Upsert a stream of staged rows into the final table; each micro-batch is visible immediately."""
    return schedule.start(
        staged_df.writeStream.foreachBatch(
            lambda batch_df, _: merge_rows(warehouse, batch_df)
        )
    )


def _run_no_expr(path_col: str) -> str:
    return (
        rf"try_cast(regexp_extract({path_col}, r'/run_no=(-?\d+)/[^/]*\z', 1) AS int)"
    )
