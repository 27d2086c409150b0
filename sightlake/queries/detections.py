"""Queries over ``final_objects``, the stored detections."""

from pyspark.sql import DataFrame, SparkSession

from sightlake.operators import (
    analytics,
    merging,
    neighbors,
    palette,
    plausibility,
    presence,
    quality,
    sketches,
    tracking,
)
from sightlake.queries.boxes import COLOR_NAME_SQL, DETECTION_ID_SQL, region_sql
from sightlake.sources.tables import read_table


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "final_objects")


def objects_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per class."""
    return analytics.objects_by_class(_stored(spark, data_dir))


OBJECTS_BY_CLASS_SQL = """
SELECT class_name, count(*) AS total_objects FROM final_objects GROUP BY ALL
"""


def persons_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person detections per video or camera."""
    return analytics.persons_by_video(_stored(spark, data_dir))


_VIDEOS_SQL = "(FROM final_objects WHERE source_type = 'video')"
_VIDEO_PERSONS_SQL = f"(FROM {_VIDEOS_SQL} WHERE class_name = 'person')"
PERSONS_BY_VIDEO_SQL = f"""
SELECT source_id, count(*) AS total_persons FROM {_VIDEO_PERSONS_SQL} GROUP BY ALL
"""


def avg_area_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bounding box area per class."""
    return analytics.avg_area_by_class(_stored(spark, data_dir))


AVG_AREA_BY_CLASS_SQL = """
SELECT class_name, sign(area) * ((200 * abs(area) + n) // (2 * n)) / 100 AS avg_bbox_area
FROM (SELECT class_name, sum(area_pixels) AS area, count(*) AS n FROM final_objects GROUP BY ALL)
"""


def colors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per class and dominant colour."""
    return analytics.colors_by_class(_stored(spark, data_dir))


COLORS_BY_CLASS_SQL = """
SELECT class_name, dominant_color_name, count(*) AS total FROM final_objects GROUP BY ALL
"""


def objects_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per video and 10-second window."""
    return analytics.objects_by_window(_stored(spark, data_dir))


OBJECTS_BY_WINDOW_SQL = f"""
SELECT source_id, batch_window_start, batch_window_end, count(*) AS total_objects
FROM {_VIDEOS_SQL}
GROUP BY ALL
"""


def warehouse_preview(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the source, class and confidence of up to ``count`` stored detections."""
    return analytics.preview(_stored(spark, data_dir), count)


def whole_row_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return up to ``count`` stored detections with all columns."""
    return analytics.whole_row_preview(_stored(spark, data_dir), count)


def regions_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's distribution across the regions of the 3x3 grid."""
    return analytics.regions_by_class(_stored(spark, data_dir))


REGIONS_BY_CLASS_SQL = f"""
SELECT class_name, position_region, count(*) AS total_objects,
    count(*) / any_value(classes.total_objects) AS class_share
FROM final_objects JOIN ({OBJECTS_BY_CLASS_SQL}) classes USING (class_name)
GROUP BY class_name, position_region
"""


def peak_persons_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak per-frame person count for each video and 10-second window."""
    return analytics.peak_persons_by_window(_stored(spark, data_dir))


PEAK_PERSONS_SQL = f"""
SELECT source_id, batch_window_start, sum(seen)::BIGINT AS total_persons, count(*) AS frames,
    max(seen) AS peak_persons, first(frame_number ORDER BY seen DESC, frame_number) AS peak_frame
FROM (
    SELECT source_id, batch_window_start, frame_number, count(*) AS seen
    FROM {_VIDEO_PERSONS_SQL}
    GROUP BY ALL
)
GROUP BY ALL
"""


def top_detections_by_class(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` detections per class by confidence, with their source and frame."""
    return analytics.top_detections_by_class(_stored(spark, data_dir), count)


TOP_DETECTIONS_SQL = """
SELECT class_name,
    row_number() OVER (PARTITION BY class_name ORDER BY confidence DESC, detection_id)::INT
        AS rank_no,
    detection_id, source_id, frame_number, confidence
FROM final_objects
WHERE NOT isnan(confidence)
QUALIFY rank_no <= 10
"""


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per image, video or camera, for searching media by content."""
    return analytics.source_catalog(_stored(spark, data_dir))


SOURCE_CATALOG_SQL = """
SELECT source_type, source_id, count(*) AS detections, count(DISTINCT frame_number) AS frames,
    count(DISTINCT class_name) AS classes,
    first(class_name ORDER BY seen DESC, class_name) AS top_class,
    max(ingestion_date) AS last_ingestion
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_type, source_id, class_name) AS seen
    FROM final_objects
)
GROUP BY ALL
"""


def class_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames in which each pair of classes co-occurs."""
    return analytics.class_cooccurrence(_stored(spark, data_dir))


CLASS_COOCCURRENCE_SQL = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY class_name) AS frames
    FROM (SELECT DISTINCT source_id, frame_number, class_name FROM final_objects)
)
SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS frames_together,
    a.frames AS frames_a, b.frames AS frames_b
FROM seen a JOIN seen b USING (source_id, frame_number)
WHERE a.class_name < b.class_name
GROUP BY ALL
"""


def presence_intervals(
    spark: SparkSession, data_dir: str, max_gap: int = presence.MAX_FRAME_GAP
) -> DataFrame:
    """Sessionize detections into presence intervals per video and class."""
    return presence.presence_intervals(_stored(spark, data_dir), max_gap)


def intervals_sql(detections_sql: str) -> str:
    """Build SQL that computes presence intervals from the given video detections."""
    return f"""
    SELECT source_id, class_name, min(frame_number) AS first_frame, max(frame_number) AS last_frame,
        count(*) AS detections, count(DISTINCT frame_number) AS frames
    FROM (
        SELECT *, count(*) FILTER (step > 30) OVER timeline AS stretch
        FROM (
            SELECT *, frame_number::BIGINT - lag(frame_number) OVER (
                PARTITION BY source_id, class_name ORDER BY frame_number
            ) AS step
            FROM {detections_sql}
        )
        WINDOW timeline AS (PARTITION BY source_id, class_name ORDER BY frame_number)
    )
    GROUP BY source_id, class_name, stretch
    """


PRESENCE_INTERVALS_SQL = intervals_sql(_VIDEOS_SQL)


def related_object_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-frame overlaps per detection and flag persons with a backpack or phone."""
    return neighbors.related_object_flags(_stored(spark, data_dir))


_INTERSECTION_WIDTH = "(least(a.x_max, b.x_max)::DOUBLE - greatest(a.x_min, b.x_min))"
_INTERSECTION_HEIGHT = "(least(a.y_max, b.y_max)::DOUBLE - greatest(a.y_min, b.y_min))"
RELATED_OBJECT_FLAGS_SQL = f"""
SELECT a.detection_id,
    bool_or(a.class_name = 'person' AND b.class_name = 'backpack') IS TRUE AS has_backpack,
    bool_or(a.class_name = 'person' AND b.class_name = 'cell phone') IS TRUE AS has_cellphone,
    count(b.detection_id)::INT AS nearby_objects_count
FROM final_objects a LEFT JOIN final_objects b
    ON a.source_id = b.source_id AND a.frame_number = b.frame_number
    AND a.detection_id <> b.detection_id AND {_INTERSECTION_WIDTH} > 0 AND {_INTERSECTION_HEIGHT} > 0
GROUP BY a.detection_id
"""


def track_objects(
    spark: SparkSession,
    data_dir: str,
    max_gap: int = tracking.MAX_FRAME_GAP,
    min_overlap: float = tracking.MIN_OVERLAP,
) -> DataFrame:
    """Return each video detection's track ID, position in the track and track length."""
    tracks_df = tracking.track_objects(_stored(spark, data_dir), max_gap, min_overlap)
    return tracks_df.select("detection_id", "track_id", "step_no", "track_length")


TRACKS_SQL = f"""
WITH RECURSIVE boxes AS (
    SELECT *, (x_max::DOUBLE - x_min) * (y_max::DOUBLE - y_min) AS area FROM {_VIDEOS_SQL}
), candidates AS (
    SELECT a.detection_id AS earlier, b.detection_id AS later,
        b.frame_number::BIGINT - a.frame_number AS gap,
        {_INTERSECTION_WIDTH} * {_INTERSECTION_HEIGHT} AS shared, shared / (a.area + b.area - shared) AS overlap
    FROM boxes a JOIN boxes b USING (source_id, class_name)
    WHERE gap BETWEEN 1 AND 10 AND {_INTERSECTION_WIDTH} > 0 AND {_INTERSECTION_HEIGHT} > 0 AND overlap >= 0.3
), links AS MATERIALIZED (
    SELECT earlier, later
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY earlier ORDER BY gap, overlap DESC, later) = 1
        AND row_number() OVER (PARTITION BY later ORDER BY gap, overlap DESC, earlier) = 1
), walk AS (
    SELECT detection_id, detection_id AS track_id, 1::BIGINT AS step_no
    FROM boxes ANTI JOIN links ON detection_id = later
    UNION ALL
    SELECT later, track_id, step_no + 1 FROM walk JOIN links ON detection_id = earlier
)
SELECT *, count(*) OVER (PARTITION BY track_id) AS track_length FROM walk
"""


def distinct_persons_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count person tracks per video and summarise their dwell times in frames."""
    return tracking.distinct_persons(_stored(spark, data_dir))


DISTINCT_PERSONS_SQL = f"""
SELECT source_id, count(*) AS person_tracks, sum(seen)::BIGINT AS total_persons,
    max(stay) AS longest_stay_frames, sum(stay) / count(*) AS mean_stay_frames
FROM (
    SELECT source_id, count(*) AS seen, max(frame_number)::BIGINT - min(frame_number) AS stay
    FROM {_VIDEO_PERSONS_SQL} JOIN ({TRACKS_SQL}) USING (detection_id)
    GROUP BY source_id, track_id
)
GROUP BY source_id
"""


def derived_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived values inconsistent with their source columns; cleaning does not check this."""
    return quality.derived_column_audit(_stored(spark, data_dir))


_CENTER_X_NORM = "IF(frame_width > 0, center_x / frame_width, 0)"
_CENTER_Y_NORM = "IF(frame_height > 0, center_y / frame_height, 0)"
_FRAME_AREA = "(frame_width::BIGINT * frame_height)"
_EXACT_VALUES = {
    "detection_id": DETECTION_ID_SQL,
    "width": "x_max::BIGINT - x_min",
    "height": "y_max::BIGINT - y_min",
    "area_pixels": "width::BIGINT * height",
    "position_region": region_sql(_CENTER_X_NORM, _CENTER_Y_NORM),
    "dominant_color_name": COLOR_NAME_SQL,
}
_APPROX_VALUES = {
    "bbox_area_ratio": f"IF({_FRAME_AREA} > 0, area_pixels / {_FRAME_AREA}, 0)",
    "center_x": "(x_min + width / 2)",
    "center_y": "(y_min + height / 2)",
    "center_x_norm": _CENTER_X_NORM,
    "center_y_norm": _CENTER_Y_NORM,
    "timestamp_sec": "IF(fps > 0, frame_number / fps, 0)",
}
_CONSISTENCY_CHECKS = {
    name: f"{name} = ({expected})" for name, expected in _EXACT_VALUES.items()
} | {
    name: f"isfinite({expected}) AND abs({name} - {expected}) <= 1e-4 + 1e-5 * abs({expected})"
    for name, expected in _APPROX_VALUES.items()
}
DERIVED_COLUMN_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT detection_id, '{name}' AS column_name, source_id
    FROM final_objects
    WHERE ({predicate}) IS NOT TRUE
    """ for name, predicate in _CONSISTENCY_CHECKS.items())


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of confidence and box area per class."""
    return sketches.class_quantiles(_stored(spark, data_dir))


def learn_color_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten colours that describe the stored detections better than the fixed palette."""
    return palette.learn_palette(_stored(spark, data_dir))


def class_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each row that a merge would insert fits the stored detections of its class."""
    stored_df = _stored(spark, data_dir)
    inserts_df = merging.select_inserts(
        stored_df, read_table(spark, data_dir, "stage_objects")
    )
    return plausibility.score_classes(
        inserts_df, plausibility.fit_class_model(stored_df)
    )
