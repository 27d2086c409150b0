"""Write timestamped run reports and read them back as a run history."""

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightlake.operators.analytics import preview
from sightlake.operators.run_figures import COUNTED_COLUMNS, compute_run_metrics
from sightlake.plans.classify import DetectionSettings
from sightlake.runtime import written
from sightlake.schema import to_ddl
from sightlake.sources import filesystem
from sightlake.sources.csv_files import CsvFiles
from sightlake.sources.media import media_inventory
from sightlake.sources.staging import string_schema
from sightlake.sources.tables import empty_dataframe
from sightlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("images", "videos", "staging_rows", "stage_rows")
_RUN_TYPES = {
    "run_time": "string",
    "model": "string",
    "threshold": "double",
    "frame_step": "int",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "staged_batches": "bigint",
}


def report_run(
    warehouse: Warehouse,
    media: DataFrame,
    staging_path: str | None = None,
    settings: DetectionSettings | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Save a run report for a warehouse. Staging counts are zero if the staging path is missing."""
    spark = warehouse.spark
    path = staging_path or warehouse.staging_folder
    if filesystem.exists(spark, path):
        staging_rows = CsvFiles.read(spark, path).columns(COUNTED_COLUMNS)
    else:
        staging_rows = empty_dataframe(spark, string_schema(COUNTED_COLUMNS))
    return save_report(
        staging_rows,
        warehouse.stage.read(),
        media,
        warehouse.report_folder,
        settings,
        batches,
    )


def save_report(
    staging_rows: DataFrame,
    stage_rows: DataFrame,
    media: DataFrame,
    folder: str,
    settings: DetectionSettings | None = None,
    batches: int | None = None,
) -> DataFrame:
    """Save the run's metrics, settings and a preview of the loaded rows alongside earlier reports.

    Returns the saved metrics. The settings and batch count are stored as null if omitted.
    """
    run_time = (
        datetime.fromisoformat(settings.clock)
        if settings and settings.clock
        else datetime.now()
    )
    report_path = f"{folder}/run_{run_time:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    metrics = compute_run_metrics(staging_rows, stage_rows, media_inventory(media))
    saved_metrics = written(
        metrics.hint("rebalance").sortWithinPartitions("section", "line_no"),
        f"{report_path}/figures",
    )
    preview(stage_rows).write.parquet(f"{report_path}/preview")

    run_metadata = dict(
        saved_metrics.filter("section = 'summary'").select("label", "total").collect()
    )
    run_metadata.update(
        run_time=f"{run_time:%Y-%m-%d %H:%M:%S}", staged_batches=batches
    )
    if settings:
        run_metadata.update(
            model=settings.detector.name, threshold=settings.min_confidence
        )
        run_metadata.update(frame_step=settings.frame_step)
    columns = (
        lit(run_metadata.get(name)).cast(data_type).alias(name)
        for name, data_type in _RUN_TYPES.items()
    )
    saved_metrics.sparkSession.range(1, numPartitions=1).select(*columns).write.parquet(
        f"{report_path}/run"
    )
    log.info("Saved the run report at %s", report_path)
    return saved_metrics


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per saved report with its model, settings and counts, ordered by run time."""
    run_paths = filesystem.glob(spark, folder, "run_*/run")
    if not run_paths:
        return empty_dataframe(spark, to_ddl(_RUN_TYPES))
    return spark.read.schema(to_ddl(_RUN_TYPES)).parquet(*run_paths).orderBy("run_time")
