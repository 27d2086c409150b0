"""Neighbour counts and related-object flags for each detection within its frame.

Boxes in a normal-sized frame are compared pairwise. That is quadratic in the number of boxes, so
skewed frames use prefix sums to count neighbours without enumerating the pairs.
"""

from pyspark.sql import DataFrame

from sightlake.functions.expressions import with_sql_columns, quote, aggregate_by
from sightlake.functions.geometry import HAS_AREA, intersects
from sightlake.functions.ranges import marks_above, marks_up_to
from sightlake.operators.groups import split_skewed_groups
from sightlake.runtime import materialize
from sightlake.schema import CORNER_COLUMNS

MAX_BOXES_PER_FRAME = 256

# Each flag is set on a person whose box overlaps a box of the mapped class.
RELATED_CLASS_BY_FLAG = {"has_backpack": "backpack", "has_cellphone": "cell phone"}

_FRAME_KEYS = ("source_id", "frame_number")
# A neighbour's contribution to each count column.
_COUNT_EXPRS = {
    **{
        flag: f"int(class_name = {quote(name)})"
        for flag, name in RELATED_CLASS_BY_FLAG.items()
    },
    "touching": "1",
}


def related_object_flags(
    detections: DataFrame, limit: int = MAX_BOXES_PER_FRAME
) -> DataFrame:
    """Compute ``has_backpack``, ``has_cellphone`` and ``nearby_objects_count`` for every detection.

    Two boxes in a frame are neighbours when their intersection has a positive area. ``limit`` only
    selects the algorithm for each frame and does not affect the result.
    """
    boxes = detections.select(
        "detection_id", *_FRAME_KEYS, "class_name", *CORNER_COLUMNS
    )
    normal_boxes, skewed_boxes = split_skewed_groups(boxes, _FRAME_KEYS, limit)
    neighbor_counts = _count_neighbors_pairwise(normal_boxes)
    if skewed_boxes is not None:
        neighbor_counts = neighbor_counts.unionByName(
            _count_neighbors_by_corners(materialize(skewed_boxes))
        )
    return neighbor_counts.selectExpr(
        "detection_id",
        *(
            f"class_name = 'person' AND {flag} > 0 AS {flag}"
            for flag in RELATED_CLASS_BY_FLAG
        ),
        # Exclude the self-match: a box with a positive area intersects itself.
        "int(greatest(touching - 1, 0)) AS nearby_objects_count",
    )


def _count_neighbors_pairwise(boxes: DataFrame) -> DataFrame:
    box_expr = f"struct(class_name, {', '.join(CORNER_COLUMNS)})"
    with_box = with_sql_columns(boxes, box=f"IF({HAS_AREA}, {box_expr}, NULL)")
    with_frame_boxes = with_sql_columns(
        with_box,
        everyone=f"collect_list(box) OVER (PARTITION BY {', '.join(_FRAME_KEYS)})",
    )
    overlaps_expr = f"filter(everyone, other -> {intersects('box', 'other')})"
    return with_sql_columns(
        with_frame_boxes, near=f"{overlaps_expr}.class_name"
    ).selectExpr(
        "detection_id",
        "class_name",
        *(
            f"int(array_contains(near, {quote(RELATED_CLASS_BY_FLAG[flag])})) AS {flag}"
            for flag in RELATED_CLASS_BY_FLAG
        ),
        "size(near) AS touching",
    )


def _count_neighbors_by_corners(boxes: DataFrame) -> DataFrame:
    """Count each box's neighbours by inclusion-exclusion.

    Along one axis, the boxes that overlap a box are those that start before it ends, minus those
    that end before it starts. Multiplying both axes gives four signed terms, and each term counts
    the corners of one kind that lie above and to the left of a query point.
    """
    corners_expr = """stack(4,
        1, x_min, y_min,
        2, x_min, y_max,
        3, x_max, y_min,
        4, x_max, y_max
    ) AS (kind, x, y)"""
    signed_terms_expr = """stack(4,
        1, x_max + 0L, y_max + 0L, +1,
        2, x_max + 0L, y_min + 1L, -1,
        3, x_min + 1L, y_max + 0L, -1,
        4, x_min + 1L, y_min + 1L, +1
    ) AS (kind, x, y, sign)"""
    nonempty_boxes = boxes.filter(HAS_AREA)
    points = with_sql_columns(nonempty_boxes, **_COUNT_EXPRS).selectExpr(
        *_FRAME_KEYS, corners_expr, *_COUNT_EXPRS
    )
    queries = nonempty_boxes.selectExpr("detection_id", *_FRAME_KEYS, signed_terms_expr)
    x_span = nonempty_boxes.selectExpr(
        "coalesce(bigint(max(x_max)) - min(x_min), 1)"
    ).first()[0]

    join_keys = [*_FRAME_KEYS, "kind", "x", "y"]
    prefix_sums = materialize(
        _prefix_sum_2d(points, queries.select(*join_keys), x_span)
    )
    totals = aggregate_by(
        queries.join(prefix_sums.hint("merge"), join_keys),
        ["detection_id"],
        **{name: f"sum(sign * {name})" for name in _COUNT_EXPRS},
    )
    neighbor_counts = boxes.select("detection_id", "class_name").join(
        totals, "detection_id", "left"
    )
    return neighbor_counts.fillna(0, list(_COUNT_EXPRS))


def _prefix_sum_2d(points: DataFrame, queries: DataFrame, x_span: int) -> DataFrame:
    """For each distinct query, sum the counts of the points with both a lower x and a lower y.

    A point to the left of a query shares exactly one x-range bucket (``mark``) with it, and a
    running sum within each bucket handles y. Identical points are pre-aggregated, so a bucket's row
    count is bounded by the number of pixels in its strip of the image.
    """
    partition_keys = [*_FRAME_KEYS, "kind"]
    point_keys = [*partition_keys, "x", "y"]
    sum_exprs = {name: f"sum({name})" for name in _COUNT_EXPRS}
    bucketed_points = aggregate_by(points, point_keys, **sum_exprs).selectExpr(
        "*", "false AS asked", f"explode({marks_above('x', x_span)}) AS mark"
    )
    bucketed_queries = queries.distinct().selectExpr(
        "*", "true AS asked", f"explode({marks_up_to('x', x_span)}) AS mark"
    )
    # Queries sort before points with the same y, which excludes those points from the sum.
    window_spec = f"""OVER (
        PARTITION BY {", ".join(partition_keys)}, mark ORDER BY y, asked DESC ROWS UNBOUNDED PRECEDING
    )"""
    running_sums = with_sql_columns(
        bucketed_points.unionByName(bucketed_queries, allowMissingColumns=True),
        **{name: f"sum({name}) {window_spec}" for name in _COUNT_EXPRS},
    )
    return aggregate_by(running_sums.filter("asked"), point_keys, **sum_exprs)
