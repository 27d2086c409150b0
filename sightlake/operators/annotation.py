"""Bringing separately reported boxes to the pixels of their frames, to measure or to draw them.

Boxes are gathered before the join, so pixels are shuffled once per frame rather than per box.
Pictures compress so well that their stored size says nothing about the memory they need, so the
joins are pinned to sort-merge and never broadcast them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.operators import enrichment
from sightlake.operators.frames import IS_READABLE
from sightlake.runtime import broadcast_if_small, materialize
from sightlake.schema import MIN_CONFIDENCE
from sightlake.vision.boxes import mean_colors, outlined

MAX_BOXES_PER_CHUNK = 16_384

_IMAGE_COLUMNS = ("pixels", "frame_width", "frame_height")
_CORNERS_SQL = ", ".join(enrichment.RAW_CORNERS)
_MEAN_COLOR_SCHEMA = "box_id long, frame_id long, pixel_count long, mean_r double, mean_g double, mean_b double"


def box_colors(
    boxes: DataFrame, frames: DataFrame, limit: int = MAX_BOXES_PER_CHUNK
) -> DataFrame:
    """The pixels covered, the mean colour and its name for each box of a readable frame.

    A frame with more than ``limit`` boxes is measured by several tasks, a bundle of boxes each.
    """
    sizes = aggregate_by(boxes, ["frame_id"], bundles=f"ceil(count(*) / {limit})")
    crowded = broadcast_if_small(materialize(sizes.filter("bundles > 1")))
    bundles = "coalesce(bundles, 1)"
    dealt = with_sql_columns(
        enrichment.round_corners_to_pixels(boxes).join(crowded, "frame_id", "left"),
        bundle=f"pmod(xxhash64(box_id), {bundles})",
    )
    copies = with_sql_columns(
        _select_readable_frames(frames).join(crowded, "frame_id", "left"),
        bundle=f"explode(sequence(0, {bundles} - 1))",
    )
    gathered = aggregate_by(
        dealt,
        ["frame_id", "bundle"],
        boxes=f"collect_list(struct(box_id, {_CORNERS_SQL}))",
    )
    paired = copies.hint("merge").join(gathered, ["frame_id", "bundle"])
    return enrichment.add_color_names(
        paired.mapInArrow(_measure_box_colors, _MEAN_COLOR_SCHEMA)
    ).drop(*enrichment.MEANS)


def annotate_frames(
    frames: DataFrame,
    boxes: DataFrame,
    classes: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Every readable frame with its confident boxes outlined in ``pixels``.

    ``labels`` holds the boxes' captions and the points where they belong, most confident first.
    A frame's boxes meet in one task only because its result row lists them all. Of them only the
    distinct corners leave the JVM.
    """

    @arrow_udf("binary")
    def drawn(
        pixels: pa.Array, widths: pa.Array, heights: pa.Array, outlines: pa.Array
    ) -> pa.Array:
        inked = map(
            outlined,
            _iter_image_arrays(pixels, widths, heights),
            _to_corner_arrays(outlines),
        )
        return pa.array([picture.tobytes() for picture in inked], pa.binary())

    usable = enrichment.round_corners_to_pixels(
        enrichment.filter_by_confidence(boxes, min_confidence)
    )
    anchored = with_sql_columns(
        usable, x_min="greatest(x1, 0)", y_min="greatest(y1, 0)"
    )
    captioned = enrichment.add_box_labels(enrichment.add_class_names(anchored, classes))
    label = "named_struct('text', label, 'x', label_x, 'y', label_y)"
    marks = aggregate_by(
        captioned,
        ["frame_id"],
        outlines=f"collect_set(struct({_CORNERS_SQL}))",
        labels=f"sort_array(collect_list(struct(-confidence, box_id, {label} AS label))).label",
    )
    marked = (
        _select_readable_frames(frames).hint("merge").join(marks, "frame_id", "left")
    )
    return marked.select(
        "frame_id",
        "frame_width",
        "frame_height",
        drawn(*_IMAGE_COLUMNS, "outlines").alias("pixels"),
        coalesce("labels", array()).alias("labels"),
    )


def _select_readable_frames(frames: DataFrame) -> DataFrame:
    return frames.select("frame_id", *_IMAGE_COLUMNS).filter(IS_READABLE)


def _measure_box_colors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        pictures = _iter_image_arrays(*batch.select(_IMAGE_COLUMNS).columns)
        counts, means = map(
            np.concatenate,
            zip(*map(mean_colors, pictures, _to_corner_arrays(batch["boxes"]))),
        )
        yield pa.record_batch(
            {
                "box_id": batch["boxes"].flatten().field("box_id"),
                "frame_id": batch["frame_id"].take(
                    batch["boxes"].value_parent_indices()
                ),
                "pixel_count": counts,
                **dict(zip(enrichment.MEANS, means.T)),
            }
        )


def _iter_image_arrays(
    pixels: pa.Array, widths: pa.Array, heights: pa.Array
) -> Iterator[np.ndarray]:
    for content, width, height in zip(pixels, widths.to_numpy(), heights.to_numpy()):
        yield np.frombuffer(content.as_buffer(), np.uint8).reshape(height, width, 3)


def _to_corner_arrays(boxes: pa.ListArray) -> list[np.ndarray]:
    """For each row's list of boxes, their corners as the rows of an array."""
    members = boxes.flatten()
    corners = np.column_stack([members.field(name) for name in enrichment.RAW_CORNERS])
    return np.split(corners, np.cumsum(boxes.value_lengths().fill_null(0))[:-1])
