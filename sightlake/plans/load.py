"""Incremental load: clean staging data and append new detections to the stage table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from sightlake.operators import cleaning, id_filter
from sightlake.runtime import persisted, scratch_tables
from sightlake.schema import STORED_COLUMNS
from sightlake.sources import filesystem
from sightlake.sources.batches import write_batches
from sightlake.sources.csv_files import FILE_ORDER, ROW_KEYS, rows_at
from sightlake.sources.ledger import Ledger
from sightlake.sources.stage import StageTable
from sightlake.sources.staging import read_staging, read_station_files

log = logging.getLogger(__name__)

# Rebalance to avoid small files when new rows are less than this fraction of the rows read.
_REBALANCE_THRESHOLD = 0.1


@dataclass(frozen=True)
class LoadReport:
    """Row counts by outcome. ``load_no`` identifies the stage table load, if one was written."""

    rows_read: int
    null_key_rows: int
    duplicate_rows: int
    failed_rule_rows: int
    rows_valid: int
    rows_skipped: int
    rows_new: int
    batches: int
    load_no: int | None = None


def load_staging(
    path: str,
    stage: StageTable,
    ledger: Ledger,
    batch_folder: str | None = None,
    dry_run: bool = False,
    skip_refused: bool = False,
) -> LoadReport:
    """Run ``load_rows`` on the staging CSV at ``path``, which must exist.

    A file with missing record columns fails the load, or is logged and skipped if ``skip_refused`` is set.
    """
    spark = stage.spark
    rows = read_staging(spark, path, skip_refused)
    use_prefilter = id_filter.should_prefilter(
        filesystem.size(spark, path), ledger.size()
    )
    return load_rows(
        rows, FILE_ORDER, stage, ledger, batch_folder, dry_run, few_rows=use_prefilter
    )


def load_station_files(
    files: DataFrame,
    stage: StageTable,
    ledger: Ledger,
    batch_folder: str | None = None,
    dry_run: bool = False,
) -> LoadReport:
    """Run ``load_rows`` on a table of CSV files, each with its own header, in path order.

    Files with missing record columns are logged and skipped.
    """
    rows = read_station_files(files)
    return load_rows(
        rows, ["file_path", "record_no"], stage, ledger, batch_folder, dry_run
    )


def load_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    stage: StageTable,
    ledger: Ledger,
    batch_folder: str | None = None,
    dry_run: bool = False,
    few_rows: bool = False,
) -> LoadReport:
    """Clean staging rows, append those not in the ledger to the stage table, and record their IDs.

    Rows are validated and counted in one pass, and only new rows are stored. They also overwrite
    the batches in ``batch_folder``, the only output of a dry run. Nothing is written if there are no
    new rows. An interrupted load can always be recovered by rerunning it. Set ``few_rows`` when the
    ledger is much larger than the input, to prefilter it by the incoming IDs before the shuffle.

    Rows in ``FILE_ORDER`` can be looked up by position, so only their IDs, positions and batch keys
    are shuffled, and a second pass fetches the new rows. Any other ordering shuffles full rows.
    """
    is_file_order = tuple(order_by) == FILE_ORDER
    shuffle_columns = (
        (*cleaning.BATCH_KEY, *ROW_KEYS) if is_file_order else STORED_COLUMNS
    )
    deduplicated = cleaning.deduplicate_with_counts(rows, order_by, shuffle_columns)
    if not dry_run:
        stage.recover(ledger)
    observation = Observation()
    metric_exprs = {**cleaning.DROP_COUNTS, **cleaning.LOAD_COUNTS}

    with scratch_tables(stage.spark, "load") as materialize:
        with persisted(
            deduplicated, StorageLevel.DISK_ONLY if few_rows else StorageLevel.NONE
        ):
            loaded_ids = (
                id_filter.filter_possible_matches(ledger.read(), deduplicated)
                if few_rows
                else ledger.read()
            )
            flagged = cleaning.flag_new_records(deduplicated, loaded_ids)
            flagged = flagged.observe(
                observation,
                *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
            )
            new_rows = materialize(
                flagged.filter("is_new").selectExpr(*shuffle_columns)
            )
        batch_count = new_rows.select(*cleaning.BATCH_KEY).distinct().count()
        report = LoadReport(
            **dict.fromkeys(metric_exprs, 0) | observation.get, batches=batch_count
        )
        if report.rows_new and is_file_order:
            new_rows = _cast_new_rows(rows_at(rows, new_rows, materialize), report)
            if batch_folder and not dry_run:
                new_rows = materialize(new_rows)
        if report.rows_new and batch_folder:
            write_batches(new_rows, batch_folder)
        if report.rows_new and not dry_run:
            report = replace(report, load_no=stage.append(new_rows, ledger))
    log.info("%s: %s", "Dry run" if dry_run else "Load", report)
    return report


def _cast_new_rows(new_rows: DataFrame, report: LoadReport) -> DataFrame:
    typed = cleaning.with_windows(cleaning.coerce_types(new_rows)).selectExpr(
        *STORED_COLUMNS
    )
    return (
        typed.hint("rebalance")
        if report.rows_new < _REBALANCE_THRESHOLD * report.rows_read
        else typed
    )
