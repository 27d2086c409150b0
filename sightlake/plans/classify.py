"""Detection job: turn media files into staging records and annotated frames."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sightlake.functions.expressions import aggregate_by
from sightlake.operators import detection
from sightlake.runtime import scratch_tables, written
from sightlake.schema import FRAME_STEP, MIN_CONFIDENCE
from sightlake.sources.annotations import AnnotationStore
from sightlake.sources.filesystem import FolderSeries
from sightlake.sources.media import get_media_folders, filter_by_source_type
from sightlake.sources.staging import RUN_METADATA_DIR, check_replaceable, write_staging
from sightlake.vision.decoding import Decoders
from sightlake.vision.detectors import Detector

log = logging.getLogger(__name__)

SOURCE_TYPES_BY_MODE = {
    "images": ("image",),
    "videos": ("video",),
    "all": ("image", "video"),
}


@dataclass(frozen=True)
class DetectionSettings:
    """Detection run settings. ``clock`` overrides the record timestamp (``yyyy-MM-dd HH:mm:ss``)."""

    detector: Detector
    min_confidence: float = MIN_CONFIDENCE
    frame_step: int = FRAME_STEP
    decoders: Decoders = Decoders()
    clock: str | None = None


@dataclass(frozen=True)
class DetectionRun:
    """Saved run metadata: the ``detection_summary`` and the skipped files with their reasons."""

    summary: DataFrame
    skipped: DataFrame


def detect_in_media(
    media: DataFrame, settings: DetectionSettings, mode: str = "all", draw: bool = False
) -> DataFrame:
    """Return the sampled frames and their boxes for the source types selected by ``mode``."""
    if mode not in SOURCE_TYPES_BY_MODE:
        raise ValueError(f"The mode must be one of {', '.join(SOURCE_TYPES_BY_MODE)}")
    return detection.detect_media(
        (
            media
            if mode == "all"
            else filter_by_source_type(media, *SOURCE_TYPES_BY_MODE[mode])
        ),
        settings.detector,
        min_confidence=settings.min_confidence,
        frame_step=settings.frame_step,
        decoders=settings.decoders,
        draw=draw,
    )


def classify_media(
    media: DataFrame,
    settings: DetectionSettings,
    staging_folder: str,
    annotated_folder: str | None = None,
    mode: str = "all",
    append: bool = False,
) -> DetectionRun:
    """Write one staging record per box, plus annotated frames if ``annotated_folder`` is set.

    Inference runs once: its output is materialized and reused downstream. Unreadable files do not
    fail the run. The summary and skipped files are recorded under ``_runs`` in the staging folder.
    """
    spark = media.sparkSession
    if not append:
        check_replaceable(spark, staging_folder)
    detected = detect_in_media(media, settings, mode, draw=annotated_folder is not None)
    folders = {
        source_type: folder
        for source_type, folder in get_media_folders(media).items()
        if source_type in SOURCE_TYPES_BY_MODE[mode]
    }
    with scratch_tables(spark, "detected") as materialize:
        if annotated_folder is None:
            detected = materialize(detected)
        else:
            detected = AnnotationStore(spark, annotated_folder).write(
                detected, settings.frame_step
            )
        write_staging(
            detection.build_detection_records(detected, settings.clock),
            staging_folder,
            append,
        )
        return _save_run(
            detected,
            folders,
            FolderSeries(spark, f"{staging_folder}/{RUN_METADATA_DIR}", "run-"),
        )


def _save_run(
    detected: DataFrame, folders: dict[str, str], runs: FolderSeries
) -> DetectionRun:
    fault_counts = aggregate_by(
        detected,
        ["source_type", "fault.reason"],
        files="count(fault)",
        example="min(concat_ws(': ', fault.file_path, fault.detail))",
    ).collect()
    for _, reason, file_count, example in fault_counts:
        if reason:
            level = (
                logging.INFO if reason in ("folder", "extension") else logging.WARNING
            )
            log.log(
                level,
                "%d files were not read whole (%s), such as %s",
                file_count,
                reason,
                example,
            )
    skipped = detection.skipped_files(detected)
    for source_type in folders.keys() - {row.source_type for row in fault_counts}:
        log.warning("The media folder %s is missing or empty", folders[source_type])
        missing = [(folders[source_type], "missing_folder", 0, 0, None)]
        skipped = skipped.union(runs.spark.createDataFrame(missing, skipped.schema))

    run_folder = runs.folder(runs.unused())
    summary = written(detection.detection_summary(detected), f"{run_folder}/summary")
    for source_type in summary.filter("scope = 'kind'").collect():
        log.info(
            "%s: %d files, %d detections",
            source_type.source_type,
            source_type.files,
            source_type.detections,
        )
    return DetectionRun(summary, written(skipped, f"{run_folder}/skipped"))
