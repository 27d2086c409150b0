"""Shared query helpers for loading media and the model and creating a scratch warehouse."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from sightlake.plans.classify import DetectionSettings
from sightlake.runtime import new_scratch_path, repartition_if_small
from sightlake.sources.media import media_from_table
from sightlake.sources.models import load_detector
from sightlake.sources.tables import read_table, table_path
from sightlake.sources.warehouse import TableNames, Warehouse

# Record timestamp for batch detection queries, fixed so that their results are reproducible.
RUN_TIMESTAMP = "2026-04-01 00:00:00"


def read_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``media_files`` table, using ``images/`` and ``videos/`` as the media directories."""
    return media_from_table(read_table(spark, data_dir, "media_files"))


def detection_settings(
    spark: SparkSession, data_dir: str, run_timestamp: str | None = None
) -> DetectionSettings:
    """Build default detection settings for the colour-key model in the ``model_classes`` table."""
    return DetectionSettings(
        load_detector(spark, table_path(data_dir, "model_classes")), clock=run_timestamp
    )


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    ledger: bool = False,
    stage: bool = False,
    final: bool = False,
) -> Warehouse:
    """Create a warehouse with the selected tables seeded from ``data_dir`` and the rest empty."""
    table_names = TableNames(database=f"scratch_{uuid.uuid4().hex}")
    warehouse = Warehouse.open(spark, new_scratch_path(spark, "warehouse"), table_names)
    if ledger:
        warehouse.ledger.note(read_table(spark, data_dir, "loaded_ids"))
    if stage:
        warehouse.stage.append(
            repartition_if_small(read_table(spark, data_dir, "stage_objects"))
        )
    if final:
        warehouse.final.append(read_table(spark, data_dir, "final_objects"))
    return warehouse
