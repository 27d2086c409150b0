"""Queries over ``raw_boxes``, which holds detector output without the frame pixels."""

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.colors import CHANNELS, PALETTE
from sightlake.operators import analytics, cleaning, enrichment, quality, suppression
from sightlake.queries.staging import cleaned_sql, text_sql
from sightlake.runtime import new_scratch_path
from sightlake.schema import CORNER_COLUMNS, KEY_COLUMNS, MIN_CONFIDENCE
from sightlake.sources import staging
from sightlake.sources.tables import read_table


def _read_raw_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_boxes")


def _read_model_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_classes")


def _round_sql(value: str, places: int) -> str:
    return f"printf('%.{places}f', ({value})::DOUBLE)::DOUBLE"


def region_sql(x: str, y: str) -> str:
    """Build a SQL expression that maps a normalised centre to its grid region."""
    return f"""
        CASE WHEN {y} < 1 / 3 THEN 'top' WHEN {y} < 2 / 3 THEN 'middle' ELSE 'bottom' END || '-' ||
        CASE WHEN {x} < 1 / 3 THEN 'left' WHEN {x} < 2 / 3 THEN 'center' ELSE 'right' END"""


_PALETTE_ROWS = ", ".join(
    str((i, name, *rgb)) for i, (name, rgb) in enumerate(PALETTE.items())
)
COLOR_NAME_SQL = f"""(
    SELECT name FROM (VALUES {_PALETTE_ROWS}) palette(place, name, r, g, b)
    ORDER BY (dom_r::DOUBLE - r) ** 2 + (dom_g::DOUBLE - g) ** 2 + (dom_b::DOUBLE - b) ** 2, place
    LIMIT 1
)"""
DETECTION_ID_SQL = "left(sha256(concat_ws('|', source_id, frame_number, local_object_id, class_id)), 32)"


def box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each box to its frame and compute its size, area, centre and grid region."""
    geometry_df = enrichment.add_box_positions(
        enrichment.clip_boxes(_read_raw_boxes(spark, data_dir))
    )
    size_columns = ["width", "height", "area_pixels", "bbox_area_ratio"]
    center_columns = ["center_x", "center_y", "center_x_norm", "center_y_norm"]
    return geometry_df.select(
        "box_id", *CORNER_COLUMNS, *size_columns, *center_columns, "position_region"
    )


BOX_GEOMETRY_SQL = f"""
WITH whole AS (
    SELECT box_id, frame_width, frame_height,
        TRY_CAST(round_even(x1, 0) AS INT) AS x1, TRY_CAST(round_even(y1, 0) AS INT) AS y1,
        TRY_CAST(round_even(x2, 0) AS INT) AS x2, TRY_CAST(round_even(y2, 0) AS INT) AS y2
    FROM raw_boxes
), measured AS (
    SELECT box_id,
        greatest(x1, 0) AS x_min, greatest(y1, 0) AS y_min,
        least(x2, frame_width) AS x_max, least(y2, frame_height) AS y_max,
        greatest(x_max::BIGINT - x_min, 0) AS w, greatest(y_max::BIGINT - y_min, 0) AS h,
        frame_width::BIGINT * frame_height AS frame_area,
        x_min + w / 2 AS center_x, y_min + h / 2 AS center_y,
        IF(frame_width > 0, center_x / frame_width, 0) AS across,
        IF(frame_height > 0, center_y / frame_height, 0) AS down
    FROM whole
    WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
)
SELECT box_id, x_min, y_min, x_max, y_max,
    w::INT AS width, h::INT AS height, (w * h)::INT AS area_pixels,
    {_round_sql("IF(frame_area > 0, w * h / frame_area, 0)", 8)} AS bbox_area_ratio,
    center_x, center_y,
    {_round_sql("across", 8)} AS center_x_norm, {_round_sql("down", 8)} AS center_y_norm,
    {region_sql("across", "down")} AS position_region
FROM measured
WHERE w * h <= 2147483647
"""


def nearest_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each box's mean RGB rounded to integers and the name of the nearest palette colour."""
    colors_df = enrichment.add_color_names(_read_raw_boxes(spark, data_dir))
    return colors_df.select("box_id", *CHANNELS, "dominant_color_name")


NEAREST_COLOR_SQL = f"""
SELECT box_id, dom_r, dom_g, dom_b, IF(known, {COLOR_NAME_SQL}, 'unknown') AS dominant_color_name
FROM (
    SELECT box_id,
        mean_r BETWEEN 0 AND 255 AND mean_g BETWEEN 0 AND 255 AND mean_b BETWEEN 0 AND 255 AS known,
        round_even(IF(known, mean_r, 0), 0)::INT AS dom_r,
        round_even(IF(known, mean_g, 0), 0)::INT AS dom_g,
        round_even(IF(known, mean_b, 0), 0)::INT AS dom_b
    FROM raw_boxes
)
"""


def number_boxes(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Filter boxes by confidence and add a per-frame index, class name and deterministic ID."""
    detections_df = enrichment.assign_detection_ids(
        _read_raw_boxes(spark, data_dir), min_confidence
    )
    id_columns = ["source_id", "frame_number", "local_object_id", "class_id"]
    return enrichment.add_class_names(
        detections_df, _read_model_classes(spark, data_dir)
    ).select("box_id", "pass_id", *id_columns, "class_name", "detection_id")


NUMBER_BOXES_SQL = f"""
SELECT *, {DETECTION_ID_SQL} AS detection_id
FROM (
    SELECT box_id, pass_id, regexp_extract(source_path, '([^/]+)/*$', 1) AS source_id, frame_number,
        (row_number() OVER (PARTITION BY pass_id ORDER BY confidence DESC, box_id) - 1)::INT
            AS local_object_id,
        class_id, coalesce(class_name, class_id::VARCHAR) AS class_name
    FROM raw_boxes
    SEMI JOIN ({BOX_GEOMETRY_SQL}) USING (box_id)
    LEFT JOIN model_classes USING (class_id)
    WHERE isfinite(confidence) AND confidence >= 0.35
)
"""


def box_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label text and position for each box that meets the confidence threshold."""
    clipped_df = enrichment.clip_boxes(
        enrichment.filter_by_confidence(_read_raw_boxes(spark, data_dir))
    )
    with_class_names_df = enrichment.add_class_names(
        clipped_df, _read_model_classes(spark, data_dir)
    )
    return enrichment.add_box_labels(with_class_names_df).select(
        "box_id", "label", "label_x", "label_y"
    )


BOX_LABELS_SQL = f"""
SELECT box_id, class_name || printf(' %.2f', {_round_sql("confidence", 6)}) AS label,
    x_min AS label_x, greatest(y_min - 8, 20) AS label_y
FROM ({NUMBER_BOXES_SQL}) JOIN ({BOX_GEOMETRY_SQL}) USING (box_id) JOIN raw_boxes USING (box_id)
"""


def enrich_boxes(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Build the full detection record for each box that meets ``min_confidence``."""
    boxes_df = _read_raw_boxes(spark, data_dir)
    classes_df = _read_model_classes(spark, data_dir)
    return enrichment.enrich_boxes(boxes_df, classes_df, min_confidence)


ENRICH_BOXES_SQL = f"""
SELECT box_id, detection_id, source_type, source_id, raw.frame_number, local_object_id,
    raw.class_id, class_name, {_round_sql("confidence", 6)} AS confidence,
    x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height,
    bbox_area_ratio, center_x, center_y, center_x_norm, center_y_norm, position_region,
    IF(area_pixels > 0, dominant_color_name, 'unknown') AS dominant_color_name,
    IF(area_pixels > 0, dom_r, 0) AS dom_r, IF(area_pixels > 0, dom_g, 0) AS dom_g,
    IF(area_pixels > 0, dom_b, 0) AS dom_b,
    {_round_sql("IF(rate > 0, raw.frame_number / rate, 0)", 4)} AS timestamp_sec,
    {_round_sql("rate", 4)} AS fps,
    strftime(detected_at, '%Y-%m-%d %H:%M:%S') AS ingestion_date,
    has_backpack IS TRUE AS has_backpack, has_cellphone IS TRUE AS has_cellphone,
    coalesce(nearby_objects_count, 0) AS nearby_objects_count
FROM (
    SELECT *,
        CASE WHEN source_type = 'image' THEN 0 WHEN isfinite(fps) AND fps <> 0 THEN fps ELSE 30 END
            AS rate
    FROM raw_boxes
) raw
JOIN ({NUMBER_BOXES_SQL}) USING (box_id)
JOIN ({BOX_GEOMETRY_SQL}) USING (box_id)
JOIN ({NEAREST_COLOR_SQL}) USING (box_id)
"""


def staging_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write image records to the staging CSV, append the rest, and return its totals by source."""
    staging_dir = new_scratch_path(spark, "staging")
    records_df = enrich_boxes(spark, data_dir)
    staging.write_staging(records_df.filter("source_type = 'image'"), staging_dir)
    staging.write_staging(
        records_df.filter("source_type <> 'image'"), staging_dir, append=True
    )
    totals_df = analytics.source_totals(staging.read_typed_staging(spark, staging_dir))
    return totals_df.withColumnRenamed("total_rows", "records")


STAGED_SOURCE_TOTALS_SQL = f"""
SELECT source_type, source_id, count(*) AS records, count(DISTINCT detection_id) AS distinct_ids,
    sum(area_pixels)::BIGINT AS total_area
FROM ({ENRICH_BOXES_SQL})
GROUP BY ALL
"""


def boxes_to_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw boxes and count distinct valid detections per video and 10-second window."""
    cleaned_df = cleaning.clean_detections(enrich_boxes(spark, data_dir), ["box_id"])
    return analytics.window_counts(cleaned_df)


_BOXES_AS_STAGING_SQL = f"""
SELECT box_id AS line_id,
    * EXCLUDE (box_id) REPLACE ({", ".join(f"{text_sql(key)} AS {key}" for key in KEY_COLUMNS)})
FROM ({ENRICH_BOXES_SQL})
"""
BOX_WINDOW_COUNTS_SQL = f"""
SELECT source_id, batch_window_start, batch_window_end, count(*) AS total_objects
FROM ({cleaned_sql(_BOXES_AS_STAGING_SQL)})
WHERE source_type = 'video'
GROUP BY ALL
"""


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boxes and detector passes per class at each confidence threshold from 5% to 95%."""
    return quality.sweep_thresholds(
        _read_raw_boxes(spark, data_dir), _read_model_classes(spark, data_dir)
    )


THRESHOLD_SWEEP_SQL = """
SELECT class_id, threshold_pct, coalesce(class_name, class_id::VARCHAR) AS class_name,
    count(*) FILTER (isfinite(confidence) AND confidence >= threshold_pct / 100) AS boxes,
    count(DISTINCT pass_id) FILTER (isfinite(confidence) AND confidence >= threshold_pct / 100)
        AS passes
FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM raw_boxes)
LEFT JOIN model_classes USING (class_id)
GROUP BY ALL
"""


def source_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names shared across directories, whose detections could be mistaken for duplicates."""
    return quality.find_source_name_collisions(
        enrichment.assign_detection_ids(_read_raw_boxes(spark, data_dir))
    )


NAME_COLLISIONS_SQL = f"""
SELECT source_id, count(DISTINCT path) AS paths, min(path) AS first_path, count(*) AS boxes,
    count(DISTINCT detection_id) FILTER (places > 1) AS colliding_ids
FROM (
    SELECT source_id, detection_id, rtrim(source_path, '/') AS path,
        count(DISTINCT path) OVER (PARTITION BY source_id, detection_id) AS places
    FROM ({NUMBER_BOXES_SQL}) JOIN raw_boxes USING (box_id)
)
GROUP BY source_id
HAVING paths > 1
"""


def suppress_overlapping_boxes(
    spark: SparkSession, data_dir: str, max_overlap: float = suppression.MAX_OVERLAP
) -> DataFrame:
    """Apply non-maximum suppression to the boxes that meet the confidence threshold.

    The result shows whether each box is kept and, if not, which box suppresses it.
    """
    clipped_df = enrichment.clip_boxes(
        enrichment.filter_by_confidence(_read_raw_boxes(spark, data_dir))
    )
    return suppression.suppress_overlaps(clipped_df, max_overlap)
