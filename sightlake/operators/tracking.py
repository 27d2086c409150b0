"""Object tracking: link video detections across frames so that each object has one track ID.

Candidate pairs come from an equi-join on source, class and a time key, which distributes a long
video across tasks and never pairs boxes from the same frame. For skewed frames, a grid cell is added
to the join key so that only boxes of similar position and size are compared, and hot cells are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.geometry import (
    HAS_AREA,
    index_cell_key,
    intersection_over_union,
    probe_cell_keys,
)
from sightlake.functions.ranges import marks_above, marks_up_to
from sightlake.operators.analytics import IS_VIDEO, IS_VIDEO_PERSON
from sightlake.operators.chains import resolve_chains
from sightlake.operators.groups import find_skewed_keys, split_by_keys
from sightlake.operators.pairing import salt_join_sides
from sightlake.runtime import Materializer, scratch_tables, repartition_if_small
from sightlake.schema import CORNER_COLUMNS

MAX_FRAME_GAP = 10
MIN_OVERLAP = 0.3
MAX_BOXES_PER_FRAME = 64

# Detections are only linked within the same source and class.
_TRACKING_KEYS = ("source_id", "class_name")
_FRAME_KEYS = (*_TRACKING_KEYS, "frame_number")
_FRAMES_PER_TASK = 4_096


def track_objects(
    detections: DataFrame,
    max_gap: int = MAX_FRAME_GAP,
    min_overlap: float = MIN_OVERLAP,
    limit: int = MAX_BOXES_PER_FRAME,
) -> DataFrame:
    """Assign a ``track_id``, ``step_no`` and ``track_length`` to every video detection.

    Boxes with the same source and class are candidates when they are 1 to ``max_gap`` frames apart
    and their intersection over union is at least ``min_overlap``. Each box's best earlier and later
    matches are selected by nearest frame, then greatest overlap, then lowest ID. Mutual best matches
    are linked, and a track takes the ID of its first detection. ``limit`` only determines the join
    keys and does not affect the result.
    """
    if max_gap < 1 or not 0 < min_overlap <= 1:
        raise ValueError(
            "The gap must be at least 1, and the overlap above 0 and at most 1"
        )
    boxes = detections.filter(IS_VIDEO).select(
        "detection_id", *_FRAME_KEYS, *CORNER_COLUMNS
    )
    skewed_keys = (
        find_skewed_keys(boxes, _FRAME_KEYS, limit).select(*_TRACKING_KEYS).distinct()
    )
    regular, skewed = split_by_keys(boxes, skewed_keys)

    with scratch_tables(detections.sparkSession, "tracking") as keep:
        pairs = _pairs(
            *_with_time_join_keys(regular.filter(HAS_AREA), max_gap),
            [*_TRACKING_KEYS, "mark"],
        )
        if skewed is not None:
            pairs = pairs.union(
                _find_pairs_by_cell(
                    skewed.filter(HAS_AREA), max_gap, min_overlap, keep, limit
                )
            )
        links = _filter_mutual_matches(
            pairs.filter(f"gap <= {max_gap} AND overlap >= {float(min_overlap)!r}D")
        )
        linked = boxes.join(links, "detection_id", "left")

        # Co-locate adjacent frames. Range partitioning costs a sampling pass but also splits skewed frames.
        if skewed is None:
            partitioned = linked.repartition(
                *_TRACKING_KEYS, expr(f"frame_number div {_FRAMES_PER_TASK}")
            )
        else:
            partitioned = linked.repartitionByRange(*_FRAME_KEYS, "detection_id")
        sorted_links = partitioned.sortWithinPartitions(*_FRAME_KEYS).select(
            "detection_id", "source_id", "frame_number", "previous_id"
        )
        tracks = resolve_chains(sorted_links, "detection_id", "previous_id")
    return tracks.withColumnsRenamed(
        {"chain_id": "track_id", "chain_length": "track_length"}
    )


def distinct_persons(
    detections: DataFrame,
    max_gap: int = MAX_FRAME_GAP,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Count the tracked people in each video and summarize their dwell time in frames."""
    tracked = track_objects(detections.filter(IS_VIDEO_PERSON), max_gap, min_overlap)
    track_stats = aggregate_by(
        tracked,
        ["source_id", "track_id"],
        seen="count(*)",
        stay="bigint(max(frame_number)) - min(frame_number)",
    )
    return aggregate_by(
        track_stats,
        ["source_id"],
        person_tracks="count(*)",
        total_persons="sum(seen)",
        longest_stay_frames="max(stay)",
        mean_stay_frames="sum(stay) / count(*)",
    )


def _with_time_join_keys(boxes: DataFrame, max_gap: int) -> list[DataFrame]:
    """Return the earlier and later sides of the self-join, each exploded by its time join keys."""
    key_exprs = (
        build_keys("frame_number", max_gap) for build_keys in (marks_above, marks_up_to)
    )
    return [
        with_sql_columns(boxes, mark=f"explode({key_expr})") for key_expr in key_exprs
    ]


def _find_pairs_by_cell(
    boxes: DataFrame, max_gap: int, min_overlap: float, keep: Materializer, limit: int
) -> DataFrame:
    # Deduplicate identical boxes in a frame: ties go to the lowest ID, so the others are never linked.
    deduplicated = keep(
        aggregate_by(
            boxes, [*_FRAME_KEYS, *CORNER_COLUMNS], detection_id="min(detection_id)"
        )
    )
    earlier, later = (
        side.alias("box")
        for side in _with_time_join_keys(repartition_if_small(deduplicated), max_gap)
    )
    probes = with_sql_columns(
        earlier, cell=f"explode({probe_cell_keys('box', min_overlap)})"
    )
    keys = [*_TRACKING_KEYS, "mark", "cell"]
    salted_sides = salt_join_sides(
        probes,
        with_sql_columns(later, cell=index_cell_key("box", min_overlap)),
        keys,
        keep,
        limit,
    )
    return _pairs(*salted_sides, [*keys, "salt"])


def _pairs(earlier: DataFrame, later: DataFrame, keys: list[str]) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could wrongly broadcast.
    joined = earlier.alias("earlier").join(later.alias("later").hint("merge"), keys)
    return joined.selectExpr(
        "earlier.detection_id AS earlier_id",
        "later.detection_id AS later_id",
        "bigint(later.frame_number) - earlier.frame_number AS gap",
        f"{intersection_over_union('earlier', 'later')} AS overlap",
    )


def _filter_mutual_matches(candidates: DataFrame) -> DataFrame:
    directed_pairs = candidates.selectExpr(
        "gap",
        "overlap",
        "stack(2, true, earlier_id, later_id, false, later_id, earlier_id) AS (ahead, own, other)",
    )
    best_matches = aggregate_by(
        directed_pairs,
        ["own", "ahead"],
        other="min(struct(gap, -overlap, other)).other",
    )
    links = best_matches.selectExpr(
        "IF(ahead, own, other) AS previous_id", "IF(ahead, other, own) AS detection_id"
    )
    # Each detection_id has only its own match and a few from earlier boxes; the next join reuses this key.
    link_counts = (
        links.repartition("detection_id").groupBy("detection_id", "previous_id").count()
    )
    return link_counts.filter("count = 2").drop("count")
