"""Bounding box utilities: colour statistics, outline drawing and non-maximum suppression."""

import numpy as np

# Annotations are pure green, and outlines are two pixels thick.
OUTLINE_COLOR = (0, 255, 0)
OUTLINE_WIDTH = 2


def mean_colors(
    picture: np.ndarray, corners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each box's pixel count and mean RGB colour. The mean is NaN for an empty box.

    The top-left corner is inclusive and the bottom-right corner is exclusive. All boxes share
    one summed-area table, compressed to the coordinates of the box edges.
    """
    clipped = _clip_boxes(picture, corners)
    (x_edges, y_edges), (left, top, right, bottom) = _compress_coordinates(
        picture, clipped
    )
    cell_sums = np.add.reduceat(
        np.add.reduceat(picture, y_edges[:-1], dtype=np.int64), x_edges[:-1], axis=1
    )
    table = np.zeros((len(y_edges), len(x_edges), 3), np.int64)
    table[1:, 1:] = cell_sums.cumsum(axis=0).cumsum(axis=1)
    sums = (
        table[bottom, right]
        - table[top, right]
        - table[bottom, left]
        + table[top, left]
    )
    counts = (clipped[:, 2:] - clipped[:, :2]).prod(axis=1)
    return counts, sums[:, ::-1] / np.where(counts, counts, np.nan)[:, None]


def outlined(picture: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Return the image with an outline drawn just inside each box, without modifying the input."""
    if not len(corners):
        return picture
    outer = _clip_boxes(picture, corners)
    inner = _clip_boxes(picture, outer + np.array([1, 1, -1, -1]) * OUTLINE_WIDTH)
    (x_edges, y_edges), (left, top, right, bottom) = _compress_coordinates(
        picture, np.concatenate([outer, inner])
    )
    # A cell is part of an outline if more outer boxes than inner boxes cover it.
    signs = np.repeat([1, -1], len(corners))
    deltas = np.zeros((len(y_edges), len(x_edges)), np.int64)
    np.add.at(
        deltas,
        ([top, bottom, top, bottom], [left, right, right, left]),
        [signs, signs, -signs, -signs],
    )
    is_outline = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1] > 0
    annotated = picture.copy()
    annotated[
        is_outline.repeat(np.diff(y_edges), axis=0).repeat(np.diff(x_edges), axis=1)
    ] = OUTLINE_COLOR
    return annotated


def _clip_boxes(picture: np.ndarray, corners: np.ndarray) -> np.ndarray:
    """Clip boxes to the image bounds and cast to integers. Inverted boxes become empty."""
    clipped = np.clip(corners, 0, picture.shape[1::-1] * 2).astype(np.int64)
    clipped[:, 2:] = np.maximum(clipped[:, 2:], clipped[:, :2])
    return clipped


def _compress_coordinates(
    picture: np.ndarray, corners: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the distinct x and y edges of the image and boxes, and each box side's index into them."""
    edges = [
        np.union1d(corners[:, axis::2], (0, picture.shape[1 - axis])) for axis in (0, 1)
    ]
    return edges, [edges[side % 2].searchsorted(corners[:, side]) for side in range(4)]


def find_suppressors(
    groups: np.ndarray, corners: np.ndarray, iou_threshold: float
) -> np.ndarray:
    """Run greedy non-maximum suppression and return each box's suppressor index, or -1 if kept.

    Boxes in a group must be contiguous and sorted best first. Each iteration keeps the first
    pending box of each group and compares it with the rest of that group, vectorised across groups.
    """
    suppressors = np.full(len(groups), -1)
    left, top, right, bottom = corners.astype(np.float64).T
    pending = np.flatnonzero((right > left) & (bottom > top))
    boxes = np.stack([left, top, right, bottom, (right - left) * (bottom - top)])[
        :, pending
    ]
    groups = groups[pending]
    while pending.size:
        group_starts = np.flatnonzero(
            np.concatenate([[True], groups[1:] != groups[:-1]])
        )
        group_sizes = np.diff(group_starts, append=pending.size)
        best_boxes = np.repeat(boxes[:, group_starts], group_sizes, axis=1)
        extent = np.minimum(boxes[2:4], best_boxes[2:4]) - np.maximum(
            boxes[:2], best_boxes[:2]
        )
        intersection = extent[0].clip(0) * extent[1].clip(0)
        remove_mask = (
            intersection / (boxes[4] + best_boxes[4] - intersection) > iou_threshold
        )
        remove_mask[group_starts] = False
        suppressors[pending[remove_mask]] = np.repeat(
            pending[group_starts], group_sizes
        )[remove_mask]
        remove_mask[group_starts] = True
        remaining = np.flatnonzero(~remove_mask)
        pending = pending[remaining]
        groups = groups[remaining]
        boxes = boxes.take(remaining, axis=1)
    return suppressors
