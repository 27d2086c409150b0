"""Enrich a detector's raw boxes into 33-column detection records.

Numbering a frame's boxes is the only step that shuffles; all others are projections.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sightlake.functions import colors, naming, timing
from sightlake.functions.expressions import (
    with_sql_columns,
    with_wide_sql_columns,
    quote,
)
from sightlake.functions.geometry import grid_region
from sightlake.functions.numbers import (
    INT_MAX,
    fits_int,
    is_finite,
    safe_divide,
    round_binary,
)
from sightlake.operators.groups import add_row_numbers
from sightlake.schema import MIN_CONFIDENCE, RECORD_COLUMNS

RAW_CORNERS = ("x1", "y1", "x2", "y2")
MEANS = ("mean_r", "mean_g", "mean_b")
DETECTOR_ORDER = ("-confidence", "box_id")

# Optional context columns for a box, with the defaults used when they are missing or null.
CONTEXT_DEFAULTS = {
    "has_backpack": "false",
    "has_cellphone": "false",
    "nearby_objects_count": "0",
}


def filter_by_confidence(
    boxes_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Keep the boxes whose confidence is finite and at least ``min_confidence``."""
    return boxes_df.filter(
        f"confidence >= {float(min_confidence)!r}D AND {is_finite('confidence')}"
    )


def round_corners_to_pixels(boxes_df: DataFrame) -> DataFrame:
    """Round raw corners to the nearest pixel, ties to even; drop boxes if a corner does not fit an int."""
    valid_df = boxes_df.filter(
        " AND ".join(fits_int(f"rint({corner})") for corner in RAW_CORNERS)
    )
    return with_sql_columns(
        valid_df,
        **{corner: f"try_cast(rint({corner}) AS int)" for corner in RAW_CORNERS},
    )


def clip_boxes(boxes_df: DataFrame) -> DataFrame:
    """Add each box's corners, size and area, clipped to the frame bounds.

    A corner is clipped on its outer side only, so a box outside the frame has inverted corners and
    size 0. Boxes whose corners or area do not fit 32-bit integers are dropped.
    """
    clipped_df = with_sql_columns(
        round_corners_to_pixels(boxes_df),
        x_min="greatest(x1, 0)",
        y_min="greatest(y1, 0)",
        x_max="least(x2, frame_width)",
        y_max="least(y2, frame_height)",
    )
    with_size_df = with_sql_columns(
        clipped_df,
        width="greatest(x_max, x_min) - x_min",
        height="greatest(y_max, y_min) - y_min",
    )
    area_sql = "bigint(width) * height"
    return with_sql_columns(
        with_size_df.filter(f"{area_sql} <= {INT_MAX}"),
        area_pixels=f"try_cast({area_sql} AS int)",
    )


def add_box_positions(clipped_df: DataFrame) -> DataFrame:
    """Add each clipped box's area ratio, centre coordinates and grid region."""
    with_center_df = with_sql_columns(
        clipped_df, center_x="x_min + width / 2D", center_y="y_min + height / 2D"
    )
    ratio_exprs = {
        "bbox_area_ratio": safe_divide(
            "area_pixels", "bigint(frame_width) * frame_height"
        ),
        "center_x_norm": safe_divide("center_x", "frame_width"),
        "center_y_norm": safe_divide("center_y", "frame_height"),
    }
    # Compute the region from the unrounded ratios, so a centre at exactly 1/3 is in the middle cell.
    return with_wide_sql_columns(
        with_sql_columns(with_center_df, **ratio_exprs),
        position_region=grid_region("center_x_norm", "center_y_norm"),
        **{name: round_binary(name, 8) for name in ratio_exprs},
    )


def add_color_names(
    boxes_df: DataFrame,
    measured: str = "true",
    palette: Mapping[str, Sequence[int]] = colors.PALETTE,
) -> DataFrame:
    """Add integer RGB channels and the nearest palette name from ``mean_r``, ``mean_g`` and ``mean_b``.

    If the means are not a valid colour or the SQL predicate ``measured`` fails, the box gets the
    unknown colour name and zero in every channel.
    """
    flagged_df = with_sql_columns(
        boxes_df, _known=f"{measured} AND {colors.is_valid_color(MEANS)}"
    )
    channel_exprs = {
        channel: f"int(rint(IF(_known, {mean_col}, 0D)))"
        for channel, mean_col in zip(colors.CHANNELS, MEANS)
    }
    color_name_sql = f"IF(_known, {colors.nearest_color_name(palette=palette)}, {quote(colors.UNKNOWN_COLOR)})"
    return with_sql_columns(
        with_sql_columns(flagged_df, **channel_exprs),
        dominant_color_name=color_name_sql,
    ).drop("_known")


def add_class_names(boxes_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add ``class_name``, falling back to the class id for classes that the model does not list.

    Spark broadcasts the class lookup table if it is small enough, and shuffles otherwise.
    """
    joined_df = boxes_df.join(
        classes_df.select("class_id", "class_name"), "class_id", "left"
    )
    return with_sql_columns(
        joined_df, class_name="coalesce(class_name, string(class_id))"
    )


def assign_detection_ids(
    raw_boxes_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter boxes by confidence, clip them, number them per detector pass and add ``detection_id``."""
    clipped_df = clip_boxes(filter_by_confidence(raw_boxes_df, min_confidence))
    numbered_df = with_sql_columns(
        add_row_numbers(clipped_df, ["pass_id"], DETECTOR_ORDER, "local_object_id"),
        local_object_id="int(local_object_id)",
        source_id=naming.base_name("source_path"),
    )
    return with_sql_columns(numbered_df, detection_id=naming.detection_id())


def add_box_labels(boxes_df: DataFrame) -> DataFrame:
    """Add ``label`` and its drawing position to boxes that have a class name and corners."""
    return with_sql_columns(
        with_sql_columns(boxes_df, _stored=round_binary("confidence", 6)),
        label=naming.label_text(confidence="_stored"),
        label_x="x_min",
        label_y=naming.label_baseline(),
    ).drop("_stored")


def to_records(boxes_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Convert clipped, numbered boxes with class names to records, preceded by ``passthrough_cols``.

    The input must include the source, frame and mean colour columns and a ``detected_at`` timestamp.
    The columns in ``CONTEXT_DEFAULTS`` are optional.
    """
    input_cols = set(boxes_df.columns)
    context_exprs = {
        name: f"coalesce({name}, {default})" if name in input_cols else default
        for name, default in CONTEXT_DEFAULTS.items()
    }
    enriched_df = add_color_names(
        add_box_positions(boxes_df), measured="area_pixels > 0"
    )
    timestamped_df = with_sql_columns(
        with_sql_columns(enriched_df, fps=timing.frame_rate()),
        timestamp_sec=safe_divide("frame_number", "fps"),
    )
    return with_sql_columns(
        timestamped_df,
        detection_id=naming.detection_id(),
        confidence=round_binary("confidence", 6),
        timestamp_sec=round_binary("timestamp_sec", 4),
        fps=round_binary("fps", 4),
        ingestion_date=timing.format_timestamp("detected_at"),
        **context_exprs,
    ).selectExpr(*passthrough_cols, *RECORD_COLUMNS)


def enrich_boxes(
    raw_boxes_df: DataFrame,
    classes_df: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Build a record with ``box_id`` for each raw box that meets ``min_confidence``, without deduplicating."""
    return to_records(
        add_class_names(assign_detection_ids(raw_boxes_df, min_confidence), classes_df),
        ["box_id"],
    )
