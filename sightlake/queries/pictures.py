"""Queries over image data: ``media_files``, ``camera_frames`` and ``camera_boxes``.

Query results replace frame pixels with their SHA-256 digest. The underlying operators return the
raw pixels.
"""

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators import annotation, detection, frames
from sightlake.operators.enrichment import RAW_CORNERS
from sightlake.plans import classify
from sightlake.queries import workspace
from sightlake.runtime import new_scratch_path, repartition_if_small
from sightlake.schema import FRAME_STEP, SOURCE_COLUMNS
from sightlake.sources import media, staging
from sightlake.sources.annotations import AnnotationStore
from sightlake.sources.tables import read_table

_PIXEL_DIGEST = "sha2(pixels, 256)"
ANNOTATION_DIGEST = (
    "bigint(size(labels)) AS box_count",
    "array_join(labels.text, '|') AS labels",
    f"{_PIXEL_DIGEST} AS pixels_sha256",
)


def media_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image and video files that a detection run would process, by path."""
    return media.media_listing(workspace.read_media(spark, data_dir))


def media_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count image and video files, including those in subdirectories."""
    return media.media_inventory(workspace.read_media(spark, data_dir))


def image_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable image into a single frame."""
    return _decoded(spark, data_dir, "image", FRAME_STEP)


def video_frames(
    spark: SparkSession, data_dir: str, frame_step: int = FRAME_STEP
) -> DataFrame:
    """Decode sampled frames from each readable video."""
    return _decoded(spark, data_dir, "video", frame_step)


def _decoded(
    spark: SparkSession, data_dir: str, kind: str, frame_step: int
) -> DataFrame:
    files_df = media.list_media(
        media.filter_by_source_type(workspace.read_media(spark, data_dir), kind)
    )
    frames_df = frames.decode_media(repartition_if_small(files_df), frame_step)
    return with_sql_columns(frames_df, pixels_sha256=_PIXEL_DIGEST).drop(
        "source_type", "pixels"
    )


def detect_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run object detection on every readable camera frame and return one row per box."""
    detector = workspace.detection_settings(spark, data_dir).detector
    frames_df = read_table(spark, data_dir, "camera_frames")
    input_df = repartition_if_small(
        frames_df.select("frame_id", "frame_width", "frame_height", "pixels")
    )
    return detection.explode_boxes(detection.detect_frames(input_df, detector)).select(
        "frame_id",
        "local_object_id",
        "class_id",
        "class_name",
        "confidence",
        *RAW_CORNERS,
    )


def box_mean_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean colour of each camera-reported box from its frame's pixels."""
    boxes_df = read_table(spark, data_dir, "camera_boxes")
    return annotation.box_colors(boxes_df, read_table(spark, data_dir, "camera_frames"))


def annotate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reported boxes on each readable camera frame and return its labels and pixel digest."""
    table_names = ("camera_frames", "camera_boxes", "model_classes")
    annotated_df = annotation.annotate_frames(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return annotated_df.selectExpr("frame_id", *ANNOTATION_DIGEST)


def annotated_media_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an annotated copy of every image and sampled video frame, then list the output."""
    settings = workspace.detection_settings(spark, data_dir)
    store = AnnotationStore(spark, new_scratch_path(spark, "annotated"))
    detections_df = classify.detect_in_media(
        workspace.read_media(spark, data_dir), settings, draw=True
    )
    store.write(detections_df, settings.frame_step)
    return store.read().selectExpr(
        *SOURCE_COLUMNS,
        "frame_number",
        "output_name",
        "output_position",
        "fps",
        "bigint(size(labels)) AS box_count",
        f"{_PIXEL_DIGEST} AS pixels_sha256",
    )


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames read and detections found per media file and per source type."""
    settings = workspace.detection_settings(spark, data_dir)
    detections_df = classify.detect_in_media(
        workspace.read_media(spark, data_dir), settings
    )
    return detection.detection_summary(detections_df)


def classify_media(
    spark: SparkSession, data_dir: str, clock: str = workspace.RUN_TIMESTAMP
) -> DataFrame:
    """Run detection over all media and return the records read back from the staging CSV."""
    output_dir = new_scratch_path(spark, "detection")
    classify.classify_media(
        workspace.read_media(spark, data_dir),
        workspace.detection_settings(spark, data_dir, clock),
        staging_folder=f"{output_dir}/staging",
        annotated_folder=f"{output_dir}/annotated",
    )
    return staging.read_typed_staging(spark, f"{output_dir}/staging")


def skipped_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection over all media and report skipped, truncated or missing inputs with reasons."""
    files_df = workspace.read_media(spark, data_dir)
    settings = workspace.detection_settings(spark, data_dir)
    return classify.classify_media(
        files_df, settings, new_scratch_path(spark, "staging")
    ).skipped.drop("detail")
