"""Sessionize video detections into intervals of continuous presence.

A continuous camera feed is too large for one task. Frames are partitioned into blocks, intervals
are built within each block, and only those near a block boundary are merged across blocks. Each
block has at most two such intervals, and 32-bit frame numbers bound the number of blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.operators.analytics import IS_VIDEO

MAX_FRAME_GAP = 30
BLOCK_BITS = 14


def block_index_expr(frame_number: str) -> str:
    """Return a SQL expression for the index of the block containing a frame."""
    return f"shiftright(bigint({frame_number}), {BLOCK_BITS})"


def presence_intervals(
    detections: DataFrame, max_gap: int = MAX_FRAME_GAP
) -> DataFrame:
    """Return one row per video, class and run of detections at most ``max_gap`` frames apart."""
    keys = ["source_id", "class_name"]
    count_columns = ["detections", "frames"]
    frame_counts = aggregate_by(
        detections.filter(IS_VIDEO),
        [*keys, "frame_number"],
        detections="count(*)",
        frames="1L",
    )
    return merge_block_intervals(
        build_block_intervals(frame_counts, keys, count_columns, max_gap),
        keys,
        count_columns,
        max_gap,
    )


def build_block_intervals(
    frame_counts: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str],
    max_gap: int,
) -> DataFrame:
    """Build intervals per ``block`` from one row per key and frame, summing ``count_columns``."""
    frame_intervals = with_sql_columns(
        frame_counts,
        block=block_index_expr("frame_number"),
        first_frame="frame_number",
        last_frame="frame_number",
    )
    return _merge_intervals(frame_intervals, [*keys, "block"], count_columns, max_gap)


def merge_block_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str],
    max_gap: int,
) -> DataFrame:
    """Merge intervals from ``build_block_intervals`` that continue across a block boundary."""
    lookback_block = block_index_expr(f"first_frame - {max_gap}L")
    lookahead_block = block_index_expr(f"last_frame + {max_gap}L")
    # Intervals too far from a boundary to merge are final and stay in a small per-block partition.
    regrouped = with_sql_columns(
        intervals, block=f"IF({lookback_block} = {lookahead_block}, block, NULL)"
    )
    return _merge_intervals(regrouped, [*keys, "block"], count_columns, max_gap).drop(
        "block"
    )


def _merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str],
    max_gap: int,
) -> DataFrame:
    if max_gap < 0:
        raise ValueError("The gap must not be negative")
    window_spec = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY first_frame)"
    gap_expr = f"bigint(first_frame) - lag(last_frame) {window_spec}"
    with_start_flag = with_sql_columns(
        intervals, _opens=f"IF({gap_expr} <= {max_gap}, 0, 1)"
    )
    return aggregate_by(
        with_sql_columns(with_start_flag, _interval=f"sum(_opens) {window_spec}"),
        [*keys, "_interval"],
        first_frame="min(first_frame)",
        last_frame="max(last_frame)",
        **{name: f"sum({name})" for name in count_columns},
    ).drop("_interval")
