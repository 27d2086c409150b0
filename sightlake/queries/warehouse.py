"""Warehouse jobs, each run against a working copy of the tables in the data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import aggregate_by
from sightlake.operators import analytics, merging, quality
from sightlake.plans import flows, load, merge, repair, report
from sightlake.queries import workspace
from sightlake.runtime import new_scratch_path
from sightlake.schema import (
    SOURCE_COLUMNS,
    STORED_COLUMNS,
    STORED_TYPES,
    WINDOW_COLUMNS,
)
from sightlake.sources import batches
from sightlake.sources.ledger import Ledger
from sightlake.sources.tables import read_table

BATCH_NAME_SQL = r"""
    'batch_' || source_type || '_' || regexp_replace(source_id, '[/\\ ]', '_', 'g')
    || '_' || batch_window_start || '_' || batch_window_end || '.csv'
"""


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the stage and final tables, then profile their columns via the catalog."""
    warehouse = workspace.create_working_copy(spark, data_dir, stage=True, final=True)
    warehouse.declare()
    stage_profile, final_profile = (
        quality.profile_column_completeness(spark.table(table)).selectExpr(
            f"'{role}' AS table_role",
            "* EXCEPT (filled_rows)",
            f"'{warehouse.storage_of(table)}' AS storage",
            "filled_rows",
        )
        for role, table in (
            ("stage", warehouse.stage.table),
            ("final", warehouse.final_table),
        )
    )
    return stage_profile.union(final_profile)


TABLE_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{role}' AS table_role, {column_no} AS column_no, '{name}' AS column_name,
        '{dtype}' AS column_type, '{storage}' AS storage,
        count(nullif({name}::VARCHAR, '')) AS filled_rows
    FROM {role}_objects
    """
    for role, storage in (("stage", "csv"), ("final", "parquet"))
    for column_no, (name, dtype) in enumerate(STORED_TYPES.items(), 1)
)


def publish_stage_as_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stage table without copying data and return per-source totals from the view."""
    return analytics.source_totals(
        workspace.create_working_copy(spark, data_dir, stage=True).publish()
    )


PUBLISHED_TOTALS_SQL = """
SELECT source_type, source_id, count(*) AS total_rows, count(DISTINCT detection_id) AS distinct_ids,
    sum(area_pixels)::BIGINT AS total_area
FROM stage_objects
GROUP BY ALL
"""


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged rows as CSV batches and return each batch's record count and byte size."""
    output_dir = new_scratch_path(spark, "batches")
    batches.write_batches(read_table(spark, data_dir, "stage_objects"), output_dir)
    return batches.batch_inventory(spark, output_dir)


def checkpoint_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the IDs from all readable JSON checkpoint files and return the updated ledger."""
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.note(read_table(spark, data_dir, "loaded_ids"))
    return ledger.import_checkpoints(read_table(spark, data_dir, "checkpoint_files"))


def repair_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger from the stage and final tables and return the action taken for each ID."""
    return repair.repair_ledger(
        workspace.create_working_copy(
            spark, data_dir, ledger=True, stage=True, final=True
        )
    )


LEDGER_REPAIRS_SQL = """
SELECT detection_id, IF(noted IS NULL, 'added', IF(held IS NULL, 'removed', 'kept')) AS action,
    coalesce(noted, 0) AS entries_before, coalesce(held, 0)::BIGINT AS entries_after
FROM (SELECT detection_id, count(*) AS noted FROM loaded_ids GROUP BY ALL)
FULL JOIN (
    SELECT detection_id, 1 AS held FROM stage_objects UNION SELECT detection_id, 1 FROM final_objects
) USING (detection_id)
"""


def load_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submitted CSV files, each with its own header, and return the newly staged rows."""
    warehouse = workspace.create_working_copy(spark, data_dir, ledger=True)
    files_df = read_table(spark, data_dir, "staging_files")
    load_result = load.load_station_files(files_df, warehouse.stage, warehouse.ledger)
    return warehouse.stage.read_load(load_result.load_no)


def merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stage table into the final table and return the result."""
    return merge.merge_stage(
        workspace.create_working_copy(spark, data_dir, stage=True, final=True)
    )


def merged_sql(staged_sql: str) -> str:
    """Build a query for the result of merging the given staged rows into ``final_objects``."""
    return f"""
    SELECT * EXCLUDE (staged)
    FROM (SELECT *, 0 AS staged FROM final_objects UNION ALL SELECT *, 1 FROM ({staged_sql}))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY detection_id
        ORDER BY ingestion_date DESC NULLS LAST, staged DESC,
            {", ".join(f"{name} DESC NULLS LAST" for name in STORED_COLUMNS)}
    )
    """


MERGED_SQL = merged_sql("FROM stage_objects")


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source that a merge would insert, update or leave unchanged."""
    final_df = read_table(spark, data_dir, "final_objects")
    return merging.summarize_changes(
        final_df, read_table(spark, data_dir, "stage_objects")
    )


MERGE_CHANGES_SQL = f"""
SELECT merged.source_id,
    count(*) FILTER (stored.detection_id IS NULL) AS inserted,
    count(stored.detection_id) FILTER (merged IS DISTINCT FROM stored) AS updated,
    count(stored.detection_id) FILTER (merged IS NOT DISTINCT FROM stored) AS unchanged
FROM ({MERGED_SQL}) merged
LEFT JOIN final_objects stored ON merged.detection_id = stored.detection_id
GROUP BY ALL
"""


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a report of run metrics and return its rows."""
    return report.save_report(
        read_table(spark, data_dir, "staging_rows"),
        read_table(spark, data_dir, "stage_objects"),
        workspace.read_media(spark, data_dir),
        new_scratch_path(spark, "reports"),
    )


_RANKINGS_SQL = " UNION ALL ".join(f"""
    SELECT '{column}', row_number() OVER (ORDER BY total DESC, value)::INT,
        IF(value = '', 'SIN_VALOR', value), total
    FROM (SELECT coalesce({column}, '') AS value, count(*) AS total FROM staging_rows GROUP BY ALL)
    """ for column in ("source_type", "class_name"))
RUN_METRICS_SQL = rf"""
WITH sources AS (SELECT DISTINCT source_id FROM staging_rows WHERE source_id <> '')
SELECT 'summary' AS section, 1 AS line_no, 'staging_rows' AS label, count(*) AS total
FROM staging_rows
UNION ALL SELECT 'summary', 2, 'sources', count(*) FROM sources
UNION ALL SELECT 'summary', 3, 'stage_rows', count(*) FROM stage_objects
UNION ALL SELECT 'summary', 4, 'images', count(*) FROM media_files
    WHERE regexp_full_match(file_path, '(?s)images/.*\.(?i:jpg|jpeg|png)')
UNION ALL SELECT 'summary', 5, 'videos', count(*) FROM media_files
    WHERE regexp_full_match(file_path, '(?s)videos/.*\.(?i:mp4|avi|mov|mkv)')
UNION ALL {_RANKINGS_SQL}
UNION ALL SELECT 'source_id', row_number() OVER (ORDER BY source_id)::INT AS place, source_id, NULL
    FROM sources QUALIFY place <= 30
"""


def media_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on all media, load and merge the new records, and return the final table."""
    warehouse = workspace.create_working_copy(
        spark, data_dir, ledger=True, stage=True, final=True
    )
    settings = workspace.detection_settings(spark, data_dir, workspace.RUN_TIMESTAMP)
    return flows.media_to_warehouse(
        warehouse, workspace.read_media(spark, data_dir), settings
    )


def full_refresh(spark: SparkSession, data_dir: str, mode: str = "all") -> DataFrame:
    """Discard all load state, rebuild it from the media, and return the published table."""
    warehouse = workspace.create_working_copy(spark, data_dir, ledger=True, stage=True)
    settings = workspace.detection_settings(spark, data_dir, workspace.RUN_TIMESTAMP)
    refreshed = flows.run_full_refresh(
        warehouse, workspace.read_media(spark, data_dir), settings, [mode]
    )
    return spark.table(refreshed.published_view)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a default refresh and a stricter one dated a day later, and return both saved reports."""
    warehouse = workspace.create_working_copy(spark, data_dir)
    media = workspace.read_media(spark, data_dir)
    defaults = workspace.detection_settings(spark, data_dir, workspace.RUN_TIMESTAMP)
    for settings in (
        defaults,
        replace(
            defaults, min_confidence=0.5, frame_step=10, clock="2026-04-02 00:00:00"
        ),
    ):
        warehouse = flows.run_full_refresh(warehouse, media, settings)
    return report.read_run_history(spark, warehouse.report_folder)


def refresh_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from images only and count the published rows by image and class."""
    return aggregate_by(
        full_refresh(spark, data_dir, "images"),
        [*SOURCE_COLUMNS, "class_name"],
        total_objects="count(*)",
        max_confidence="max(confidence)",
    )


def refresh_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from videos only and count the published rows by video and window."""
    return aggregate_by(
        full_refresh(spark, data_dir, "videos"),
        [*SOURCE_COLUMNS, *WINDOW_COLUMNS],
        total_objects="count(*)",
        frames="count(DISTINCT frame_number)",
    )


def demo_run(
    spark: SparkSession, data_dir: str, images: int = 2, videos: int = 2
) -> DataFrame:
    """Run the full pipeline on the first few images and videos and summarize the load per source."""
    warehouse = workspace.create_working_copy(spark, data_dir)
    settings = workspace.detection_settings(spark, data_dir, workspace.RUN_TIMESTAMP)
    return flows.run_demo(
        warehouse, workspace.read_media(spark, data_dir), settings, images, videos
    )
