"""End-to-end flows for a scheduler to run. A failed step aborts all downstream steps."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightlake.functions.expressions import aggregate_by
from sightlake.operators.analytics import preview
from sightlake.plans.classify import DetectionSettings, classify_media
from sightlake.plans.load import load_staging
from sightlake.plans.merge import merge_stage
from sightlake.plans.report import report_run
from sightlake.schema import SOURCE_COLUMNS
from sightlake.sources.media import select_demo_files
from sightlake.sources.staging import validate_staging
from sightlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_and_merge(
    warehouse: Warehouse,
    staging_path: str | None = None,
    batch_folder: str | None = None,
) -> DataFrame:
    """Load new staging detections, merge the entire stage table, and return the final table."""
    path = staging_path or warehouse.staging_folder
    load_staging(path, warehouse.stage, warehouse.ledger, batch_folder)
    return merge_stage(warehouse)


def media_to_warehouse(
    warehouse: Warehouse,
    media: DataFrame,
    settings: DetectionSettings,
    write_batches: bool = True,
) -> DataFrame:
    """Run detection on all media, load and merge the new records, and return the final table."""
    classify_media(
        media, settings, warehouse.staging_folder, warehouse.annotated_folder
    )
    return load_and_merge(
        warehouse, batch_folder=warehouse.batch_folder if write_batches else None
    )


def run_full_refresh(
    warehouse: Warehouse,
    media: DataFrame,
    settings: DetectionSettings,
    modes: Sequence[str] = ("all",),
    write_batches: bool = True,
) -> Warehouse:
    """Discard all load state and rebuild it from the media, with one detection run per mode.

    Staging, annotations, batches, stage and ledger start empty in a new generation, which is
    returned. Readers see the previously published rows unless and until the refresh succeeds.
    The refresh fails if nothing is detected. The media and the final table are not modified.
    """
    new_generation = warehouse.next_generation()
    for mode in modes:
        classify_media(
            media,
            settings,
            new_generation.staging_folder,
            new_generation.annotated_folder,
            mode,
            append=True,
        )
    validate_staging(new_generation.spark, new_generation.staging_folder)
    batch_folder = new_generation.batch_folder if write_batches else None
    load_report = load_staging(
        new_generation.staging_folder,
        new_generation.stage,
        new_generation.ledger,
        batch_folder,
    )

    new_generation.activate()
    sample = "\n".join(map(str, preview(new_generation.publish()).collect()))
    log.info(
        "Published %d rows as %s:\n%s",
        load_report.rows_new,
        new_generation.published_view,
        sample,
    )
    report_run(new_generation, media, settings=settings, batches=load_report.batches)
    return new_generation


def run_demo(
    warehouse: Warehouse,
    media: DataFrame,
    settings: DetectionSettings,
    images: int = 2,
    videos: int = 2,
) -> DataFrame:
    """Run a full refresh on only the first few images and videos and return row counts per file."""
    paths = select_demo_files(media, "image", images) + select_demo_files(
        media, "video", videos
    )
    demo_media = media.filter(col("file_path").isin(paths))
    new_generation = run_full_refresh(
        warehouse, demo_media, settings, modes=("images", "videos")
    )

    row_counts = aggregate_by(
        new_generation.spark.table(new_generation.published_view),
        SOURCE_COLUMNS,
        loaded="count(*)",
    )
    return demo_media.join(row_counts, list(SOURCE_COLUMNS), "left").selectExpr(
        "source_type",
        "row_number() OVER (PARTITION BY source_type ORDER BY file_path) AS pick_no",
        "source_id",
        "coalesce(loaded, 0) AS rows_loaded",
    )
