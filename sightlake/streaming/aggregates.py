"""Streaming aggregations. State is bounded per key, and results do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.operators import analytics, presence, sales
from sightlake.schema import WINDOW_COLUMNS
from sightlake.sources.snapshots import Snapshots
from sightlake.streaming.control import Schedule
from sightlake.streaming.keyed_output import KeyedOutput


def start_window_counts(
    staged_df: DataFrame, folder: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that counts distinct detections per video and window.

    State is keyed by id rather than stored as a set per window, so hot windows do not cause skew.
    """
    videos_df = staged_df.filter(analytics.IS_VIDEO)
    distinct_df = videos_df.select(
        "source_type", "source_id", *WINDOW_COLUMNS, "detection_id"
    ).distinct()
    output = _window_output(staged_df.sparkSession, folder)
    return schedule.start_updates(analytics.window_counts(distinct_df), output.write)


def read_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest counts written by ``start_window_counts``."""
    return _window_output(spark, folder).read()


def start_presence(
    staged_df: DataFrame,
    folder: str,
    schedule: Schedule,
    max_gap: int = presence.MAX_FRAME_GAP,
) -> StreamingQuery:
    """Start a query that tracks the intervals in which a person is visible in each source.

    State is the set of frame numbers per source and block. A block's intervals are recomputed
    whenever it receives a row, so a late row can extend an interval or merge two.
    """
    output = _presence_output(staged_df.sparkSession, folder)
    persons_df = staged_df.filter(analytics.IS_VIDEO_PERSON)
    detections_df = with_sql_columns(
        persons_df, block=presence.block_index_expr("frame_number")
    )
    blocks_df = aggregate_by(
        detections_df, ["source_id", "block"], seen="collect_set(frame_number)"
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        frames_df = updates_df.selectExpr(
            "source_id", "explode(seen) AS frame_number", "1L AS frames"
        )
        output.write(
            presence.build_block_intervals(
                frames_df, ["source_id"], ["frames"], max_gap
            ),
            batch_id,
        )

    return schedule.start_updates(blocks_df, write_batch)


def read_presence(
    spark: SparkSession, folder: str, max_gap: int = presence.MAX_FRAME_GAP
) -> DataFrame:
    """Read the intervals written by ``start_presence``. ``max_gap`` must match that query's value."""
    intervals_df = _presence_output(spark, folder).read()
    return presence.merge_block_intervals(
        intervals_df, ["source_id"], ["frames"], max_gap
    )


def start_sales_totals(
    lines_df: DataFrame, output: Snapshots, schedule: Schedule
) -> StreamingQuery:
    """Start a query that reports shipped sales by country and year from exact running sums."""
    return schedule.start_report(
        sales.country_year_totals(sales.compute_line_metrics(lines_df)), output
    )


def _window_output(spark: SparkSession, folder: str) -> KeyedOutput:
    schema = "source_id string, batch_window_start int, batch_window_end int, total_objects bigint"
    return KeyedOutput(spark, folder, schema, ["source_id", *WINDOW_COLUMNS])


def _presence_output(spark: SparkSession, folder: str) -> KeyedOutput:
    schema = (
        "source_id string, block bigint, first_frame int, last_frame int, frames bigint"
    )
    return KeyedOutput(spark, folder, schema, ["source_id", "block"])
