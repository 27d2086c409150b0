"""Bounding box position, overlap and spatial indexing expressions.

A ``box`` argument is a struct column or a table alias with the fields ``x_min``, ``y_min``,
``x_max`` and ``y_max``.
"""

HAS_AREA = "(x_max > x_min AND y_max > y_min)"

# Row and column labels for the 3x3 position grid.
GRID_ROWS = ("top", "middle", "bottom")
GRID_COLUMNS = ("left", "center", "right")

# Below this IoU threshold a box would probe hundreds of cells, so all boxes share one join key.
_MIN_GRID_IOU = 0.1


def grid_region(x_norm: str, y_norm: str) -> str:
    """Return the 3x3 grid cell containing a point, with coordinates normalized to the frame size."""

    def bucketize(coord: str, labels: tuple[str, str, str]) -> str:
        low, mid, high = labels
        return f"IF({coord} < 1D / 3, '{low}', IF({coord} < 2D / 3, '{mid}', '{high}'))"

    return f"concat({bucketize(y_norm, GRID_ROWS)}, '-', {bucketize(x_norm, GRID_COLUMNS)})"


def intersects(box: str, other: str) -> str:
    """Check whether two boxes with positive area overlap. Touching edges do not count."""
    return " AND ".join(
        f"{box}.{axis}_min < {other}.{axis}_max AND {other}.{axis}_min < {box}.{axis}_max"
        for axis in "xy"
    )


def intersection_over_union(box: str, other: str) -> str:
    """Return the intersection over union (IoU) of two boxes with positive area."""
    intersection = " * ".join(
        f"greatest({_intersection_length(box, other, axis)}, 0D)" for axis in "xy"
    )
    area_sum = " + ".join(
        f"{_length(b, 'x')} * {_length(b, 'y')}" for b in (box, other)
    )
    return f"try_divide({intersection}, {area_sum} - {intersection})"


def index_cell_key(box: str, min_iou: float) -> str:
    """Return a spatial join key from a box's size and centre, to match against ``probe_cell_keys``.

    Sizes are bucketed into power-of-two levels. Each level's cell size is roughly the maximum
    distance between the centres of two boxes of that size with an IoU of at least ``min_iou``.
    Keys are hashes; a collision only costs one extra comparison.
    """
    if min_iou < _MIN_GRID_IOU:
        return "0L"
    level = f"floor(log2({_longest_side(box)}))"
    cell_x, cell_y = (
        f"floor({_center(box, axis)} / {_cell_size(level, min_iou)})" for axis in "xy"
    )
    return f"xxhash64({level}, {cell_x}, {cell_y})"


def probe_cell_keys(box: str, min_iou: float) -> str:
    """Return join keys covering the index cell of every box whose IoU with ``box`` is >= ``min_iou``.

    The widths of such boxes differ by at most a factor of ``1 / min_iou``, and their centres by at
    most a fraction of their mean width determined by ``min_iou``. The same bounds apply to height.
    """
    if min_iou < _MIN_GRID_IOU:
        return "array(0L)"
    # Relax the threshold slightly so rounding error cannot exclude a pair exactly on the boundary.
    threshold = min_iou * (1 - 1e-6)
    level_bounds = ", ".join(
        f"floor(log2({_longest_side(box)} * {factor!r}D))"
        for factor in (threshold, 1 / threshold)
    )

    def get_cell_range(axis: str) -> str:
        length = _length(box, axis)
        radius = f"({length} + least({length} / {threshold!r}D, pow(2, level + 1))) * {_max_center_shift(threshold) / 2!r}D"
        center = _center(box, axis)
        cell_size = _cell_size("level", min_iou)
        return f"sequence(floor(({center} - {radius}) / {cell_size}), floor(({center} + {radius}) / {cell_size}))"

    keys = f"transform({get_cell_range('x')}, gx -> transform({get_cell_range('y')}, gy -> xxhash64(level, gx, gy)))"
    return f"flatten(transform(sequence({level_bounds}), level -> flatten({keys})))"


def _max_center_shift(min_iou: float) -> float:
    return (1 - min_iou) / (1 + min_iou)


def _cell_size(level: str, min_iou: float) -> str:
    return f"(pow(2, {level} + 1) * {max(_max_center_shift(min_iou), 0.05)!r}D)"


def _longest_side(box: str) -> str:
    return f"greatest({_length(box, 'x')}, {_length(box, 'y')})"


def _center(box: str, axis: str) -> str:
    return f"((double({box}.{axis}_min) + {box}.{axis}_max) / 2)"


def _length(box: str, axis: str) -> str:
    return f"(double({box}.{axis}_max) - {box}.{axis}_min)"


def _intersection_length(box: str, other: str, axis: str) -> str:
    end = f"least({box}.{axis}_max, {other}.{axis}_max)"
    return f"(double({end}) - greatest({box}.{axis}_min, {other}.{axis}_min))"
