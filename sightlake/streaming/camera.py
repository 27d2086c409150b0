"""Streaming jobs for live camera frames in ``CAMERA_SCHEMA``, from files, Kafka or any other source.

Detection runs on the input partitions, so a high-volume camera is spread across all tasks.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.timing import is_sampled
from sightlake.operators.cleaning import clean_detections
from sightlake.operators.detection import (
    detect_frames,
    build_detection_records,
    with_labels,
)
from sightlake.operators.frames import IS_READABLE
from sightlake.plans.classify import DetectionSettings
from sightlake.runtime import persisted
from sightlake.schema import RECORD_TYPES, to_ddl
from sightlake.sources import filesystem
from sightlake.sources.annotations import LARGE_VALUE_PARQUET_OPTIONS
from sightlake.sources.ledger import Ledger
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.stage import StageTable
from sightlake.sources.staging import write_micro_batch
from sightlake.streaming.control import Schedule
from sightlake.streaming.loading import load_new_records

# Staged camera records also include the id of the input frame they came from.
CAMERA_RECORD_TYPES = {**RECORD_TYPES, "frame_id": "bigint"}
ANNOTATED_TYPES = {
    "frame_id": "bigint",
    "source_id": "string",
    "frame_number": "int",
    "frame_width": "int",
    "frame_height": "int",
    "labels": "array<struct<text: string, x: int, y: int>>",
    "pixels": "binary",
}

_SOURCE_ID_EXPR = "concat('camera_', string(camera_index))"


def build_camera_records(frames: DataFrame, settings: DetectionSettings) -> DataFrame:
    """Build one record per box in the sampled frames. Redelivered frames are not deduplicated."""
    return _to_camera_records(_detect_objects(frames, settings, draw=False), settings)


def start_staging(
    frames: DataFrame,
    settings: DetectionSettings,
    folder: str,
    schedule: Schedule,
    annotated_folder: str | None = None,
) -> StreamingQuery:
    """Append camera records, in arrival order, to a staging folder that other runs may share.

    If ``annotated_folder`` is set, sampled frames are also written there as Parquet, with box
    outlines and labels. Writes are idempotent: a replayed micro-batch overwrites its own output.
    """
    spark = frames.sparkSession

    def write_batch(detected_df: DataFrame, batch_id: int) -> None:
        # The checkpoint's query id survives restarts and distinguishes streams sharing a folder.
        stream_id = sha256(
            filesystem.read_bytes(spark, f"{schedule.checkpoint}/metadata")
        ).hexdigest()[:16]
        with persisted(detected_df):
            if annotated_folder:
                annotated_df = with_labels(
                    detected_df.filter("boxes IS NOT NULL")
                ).select(*ANNOTATED_TYPES)
                (
                    with_sql_columns(
                        annotated_df, batch=f"'{stream_id}-{batch_id:012d}'"
                    )
                    .write.partitionBy("batch")
                    .options(
                        partitionOverwriteMode="dynamic", **LARGE_VALUE_PARQUET_OPTIONS
                    )
                    .parquet(annotated_folder, mode="overwrite")
                )
            sorted_df = (
                detected_df.drop("pixels").filter("size(boxes) > 0").orderBy("frame_id")
            )
            write_micro_batch(
                _to_camera_records(sorted_df, settings), folder, stream_id, batch_id
            )

    return schedule.start(
        _detect_objects(
            frames, settings, bool(annotated_folder)
        ).writeStream.foreachBatch(write_batch)
    )


def read_annotated(spark: SparkSession, folder: str) -> DataFrame:
    """Read the annotated frames written by ``start_staging``."""
    return spark.read.schema(to_ddl(ANNOTATED_TYPES)).parquet(folder).drop("batch")


def _detect_objects(
    frames: DataFrame, settings: DetectionSettings, draw: bool
) -> DataFrame:
    sampled_df = frames.filter(is_sampled(settings.frame_step))
    detected_df = detect_frames(
        sampled_df, settings.detector, settings.min_confidence, draw
    )
    return with_sql_columns(
        detected_df, source_type="'video'", source_id=_SOURCE_ID_EXPR
    )


def _to_camera_records(
    detected_df: DataFrame, settings: DetectionSettings
) -> DataFrame:
    return build_detection_records(
        detected_df, settings.clock, ["frame_id"]
    ).selectExpr(*CAMERA_RECORD_TYPES)


def start_load(
    frames: DataFrame,
    settings: DetectionSettings,
    stage: StageTable,
    ledger: Ledger,
    schedule: Schedule,
) -> StreamingQuery:
    """Clean and load camera records, deduplicating by id and keeping the first to arrive."""

    def load_batch(records_df: DataFrame, batch_id: int) -> None:
        load_new_records(clean_detections(records_df, ["frame_id"]), stage, ledger)

    return schedule.start(
        build_camera_records(frames, settings).writeStream.foreachBatch(load_batch)
    )


def start_summary(
    frames: DataFrame,
    settings: DetectionSettings,
    output: Snapshots,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain per-camera counts of detections and of readable, failed and sampled frames."""
    flagged_df = frames.selectExpr(
        f"{_SOURCE_ID_EXPR} AS source_id",
        f"{IS_READABLE} AS readable",
        "frame_width",
        "frame_height",
        f"IF({is_sampled(settings.frame_step)}, pixels, NULL) AS pixels",
    )
    totals_df = aggregate_by(
        detect_frames(flagged_df, settings.detector, settings.min_confidence),
        ["source_id"],
        frames_read="count_if(readable)",
        frames_failed="count_if(NOT readable)",
        frames_sampled="count(boxes)",
        detections="coalesce(sum(array_size(boxes)), 0)",
    )
    return schedule.start_report(totals_df, output)
