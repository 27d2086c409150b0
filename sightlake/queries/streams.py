"""Streaming queries, each run until it has consumed its input table in the data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sightlake.operators.sales import SALES_TYPES
from sightlake.plans.classify import classify_media
from sightlake.plans.load import load_staging
from sightlake.queries import workspace
from sightlake.queries.detections import intervals_sql
from sightlake.queries.pictures import ANNOTATION_DIGEST
from sightlake.runtime import new_scratch_path
from sightlake.schema import CAMERA_SCHEMA, RECORD_COLUMNS, STORED_SCHEMA, to_ddl
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.staging import read_typed_staging
from sightlake.sources.tables import stream_table
from sightlake.streaming import aggregates, camera, loading
from sightlake.streaming.control import Schedule


def _read_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "camera_frames", CAMERA_SCHEMA)


def _read_stage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stage_objects", STORED_SCHEMA)


def _one_shot_schedule(spark: SparkSession, large_state: bool = False) -> Schedule:
    # A one-shot stream is never resumed, so it needs no more state partitions than current cores.
    num_partitions = spark.sparkContext.defaultParallelism if large_state else None
    return Schedule(
        new_scratch_path(spark, "progress"), state_partitions=num_partitions
    )


def stream_camera_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on the camera stream and return the records appended to staging."""
    staging_dir = new_scratch_path(spark, "staging")
    frames_df = _read_frame_stream(spark, data_dir)
    settings = workspace.detection_settings(spark, data_dir)
    camera.start_staging(
        frames_df, settings, staging_dir, _one_shot_schedule(spark)
    ).awaitTermination()
    records_df = read_typed_staging(spark, staging_dir, camera.CAMERA_RECORD_TYPES)
    return records_df.selectExpr("frame_id", *RECORD_COLUMNS)


def stream_camera_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate and store sampled camera frames as they arrive, then list them with their labels."""
    output_dir = new_scratch_path(spark, "camera")
    frames_df = _read_frame_stream(spark, data_dir)
    settings = workspace.detection_settings(spark, data_dir)
    query = camera.start_staging(
        frames_df,
        settings,
        f"{output_dir}/staging",
        _one_shot_schedule(spark),
        f"{output_dir}/annotated",
    )
    query.awaitTermination()
    annotated_df = camera.read_annotated(spark, f"{output_dir}/annotated")
    return annotated_df.selectExpr("* EXCEPT (labels, pixels)", *ANNOTATION_DIGEST)


def media_and_camera_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage media file and camera stream detections, load them together, and return the stage table."""
    warehouse = workspace.create_working_copy(spark, data_dir, ledger=True)
    settings = workspace.detection_settings(spark, data_dir)
    staging_dir = warehouse.staging_folder
    classify_media(
        workspace.read_media(spark, data_dir),
        replace(settings, clock=workspace.RUN_TIMESTAMP),
        staging_dir,
    )
    camera.start_staging(
        _read_frame_stream(spark, data_dir),
        settings,
        staging_dir,
        _one_shot_schedule(spark),
    ).awaitTermination()
    load_staging(staging_dir, warehouse.stage, warehouse.ledger)
    return warehouse.stage.read()


def stream_camera_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated camera detections into the warehouse and return the published table."""
    warehouse = workspace.create_working_copy(spark, data_dir)
    frames_df = _read_frame_stream(spark, data_dir)
    settings = workspace.detection_settings(spark, data_dir)
    query = camera.start_load(
        frames_df,
        settings,
        warehouse.stage,
        warehouse.ledger,
        _one_shot_schedule(spark),
    )
    query.awaitTermination()
    return warehouse.publish()


def stream_camera_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of frames, failed reads and detections per camera."""
    totals_store = Snapshots(spark, new_scratch_path(spark, "cameras"))
    frames_df = _read_frame_stream(spark, data_dir)
    settings = workspace.detection_settings(spark, data_dir)
    camera.start_summary(
        frames_df, settings, totals_store, _one_shot_schedule(spark)
    ).awaitTermination()
    return totals_store.read()


def stream_merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows as they arrive and return the final table."""
    warehouse = workspace.create_working_copy(spark, data_dir, final=True)
    loading.start_merge(
        _read_stage_stream(spark, data_dir), warehouse, _one_shot_schedule(spark)
    ).awaitTermination()
    return spark.table(warehouse.final_table)


def stream_objects_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of distinct detections per video and 10-second window."""
    staged_df = _read_stage_stream(spark, data_dir)
    output_dir = new_scratch_path(spark, "windows")
    schedule = _one_shot_schedule(spark, large_state=True)
    aggregates.start_window_counts(staged_df, output_dir, schedule).awaitTermination()
    return aggregates.read_window_counts(spark, output_dir)


STAGED_WINDOW_COUNTS_SQL = """
SELECT source_id, batch_window_start, batch_window_end,
    count(DISTINCT detection_id) AS total_objects
FROM stage_objects
WHERE source_type = 'video'
GROUP BY ALL
"""


def stream_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute person presence intervals per source as staged rows arrive."""
    staged_df = _read_stage_stream(spark, data_dir)
    output_dir = new_scratch_path(spark, "presence")
    aggregates.start_presence(
        staged_df, output_dir, _one_shot_schedule(spark, large_state=True)
    ).awaitTermination()
    return aggregates.read_presence(spark, output_dir)


_STAGED_PERSONS_SQL = (
    "(FROM stage_objects WHERE source_type = 'video' AND class_name = 'person')"
)
STAGED_PRESENCE_SQL = f"""
SELECT source_id, first_frame, last_frame, frames FROM ({intervals_sql(_STAGED_PERSONS_SQL)})
"""


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute sales totals per country and year as extracts arrive."""
    report_store = Snapshots(spark, new_scratch_path(spark, "sales"))
    order_lines_df = stream_table(spark, data_dir, "order_lines", to_ddl(SALES_TYPES))
    aggregates.start_sales_totals(
        order_lines_df, report_store, _one_shot_schedule(spark)
    ).awaitTermination()
    return report_store.read()
