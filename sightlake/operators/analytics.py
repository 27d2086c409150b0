"""Reports over stored detections. All string comparisons are exact.

Every report uses map-side partial aggregation, so a skewed source or class adds no extra cost.
Sorted reports use their grouping keys as tiebreakers to make the order deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.numbers import rounded_mean
from sightlake.operators.groups import top_rows
from sightlake.schema import SOURCE_COLUMNS, WINDOW_COLUMNS

IS_VIDEO = "source_type = 'video'"
IS_VIDEO_PERSON = f"{IS_VIDEO} AND class_name = 'person'"


def objects_by_class(detections: DataFrame) -> DataFrame:
    """Count detections per class, sorted by count descending."""
    counts = aggregate_by(detections, ["class_name"], total_objects="count(*)")
    return counts.orderBy(desc("total_objects"), "class_name")


def persons_by_video(detections: DataFrame) -> DataFrame:
    """Count person detections per video or camera, sorted by count descending.

    Repeated detections of the same person are not deduplicated.
    """
    counts = aggregate_by(
        detections.filter(IS_VIDEO_PERSON), ["source_id"], total_persons="count(*)"
    )
    return counts.orderBy(desc("total_persons"), "source_id")


def avg_area_by_class(detections: DataFrame) -> DataFrame:
    """Average the stored bounding box area per class, rounded to two decimals and sorted descending."""
    avg_area_expr = rounded_mean("sum(area_pixels)", "count(area_pixels)")
    avg_areas = aggregate_by(detections, ["class_name"], avg_bbox_area=avg_area_expr)
    return avg_areas.orderBy(desc("avg_bbox_area"), "class_name")


def colors_by_class(detections: DataFrame) -> DataFrame:
    """Count detections per class and color name, sorted by count descending within each class."""
    counts = aggregate_by(
        detections, ["class_name", "dominant_color_name"], total="count(*)"
    )
    return counts.orderBy("class_name", desc("total"), "dominant_color_name")


def window_counts(detections: DataFrame) -> DataFrame:
    """Count video detections per source and stored window. Output is unsorted and omits empty windows."""
    keys = ["source_id", *WINDOW_COLUMNS]
    return aggregate_by(detections.filter(IS_VIDEO), keys, total_objects="count(*)")


def objects_by_window(detections: DataFrame) -> DataFrame:
    """Return ``window_counts`` sorted by source and window."""
    return window_counts(detections).orderBy("source_id", *WINDOW_COLUMNS)


def regions_by_class(detections: DataFrame) -> DataFrame:
    """Count detections per class and grid region, with each region's share of the class total."""
    counts = aggregate_by(
        detections, ["class_name", "position_region"], total_objects="count(*)"
    )
    share_expr = "total_objects / sum(total_objects) OVER (PARTITION BY class_name)"
    return with_sql_columns(counts, class_share=share_expr)


def peak_persons_by_window(detections: DataFrame) -> DataFrame:
    """Return each video window's peak per-frame person count and the first frame that reaches it."""
    keys = ["source_id", "batch_window_start"]
    frame_counts = aggregate_by(
        detections.filter(IS_VIDEO_PERSON), [*keys, "frame_number"], seen="count(*)"
    )
    return aggregate_by(
        frame_counts,
        keys,
        total_persons="sum(seen)",
        frames="count(*)",
        peak_persons="max(seen)",
        peak_frame="min_by(frame_number, struct(-seen, frame_number))",
    )


def top_detections_by_class(detections: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` detections per class by confidence, breaking ties by lowest id."""
    scored_detections = detections.filter("NOT isnan(confidence)")
    top_detections = top_rows(
        scored_detections,
        ["class_name"],
        ["confidence DESC", "detection_id"],
        count,
        "rank_no",
    )
    return top_detections.select(
        "class_name",
        "rank_no",
        "detection_id",
        "source_id",
        "frame_number",
        "confidence",
    )


def source_totals(detections: DataFrame) -> DataFrame:
    """Return the row count, distinct id count and total box area per source for table reconciliation."""
    return aggregate_by(
        detections,
        SOURCE_COLUMNS,
        total_rows="count(*)",
        distinct_ids="count(DISTINCT detection_id)",
        total_area="sum(area_pixels)",
    )


def source_catalog(detections: DataFrame) -> DataFrame:
    """Summarize detections with one row per image, video or camera.

    Grouping sets aggregate each source by class and by frame in a single scan. A second aggregation
    combines the results.
    """
    class_keys = [*SOURCE_COLUMNS, "class_name"]
    frame_keys = [*SOURCE_COLUMNS, "frame_number"]
    group_stats = detections.groupingSets(
        [class_keys, frame_keys], *class_keys, "frame_number"
    ).agg(
        expr("grouping(class_name) = 0 AS is_class"),
        expr("count(*) AS seen"),
        expr("max(ingestion_date) AS latest"),
    )
    return aggregate_by(
        group_stats,
        SOURCE_COLUMNS,
        detections="sum(seen) FILTER (WHERE is_class)",
        frames="count_if(NOT is_class)",
        classes="count_if(is_class)",
        top_class="min_by(class_name, struct(-seen, class_name)) FILTER (WHERE is_class)",
        last_ingestion="max(latest)",
    )


def class_cooccurrence(detections: DataFrame) -> DataFrame:
    """For each co-occurring class pair, count the frames containing both classes and each class.

    To avoid a self-join on detections, each frame is reduced to its set of classes, which is bounded
    by the model's class list. Frames with the same set are aggregated before exploding it into pairs.
    """
    frame_classes = aggregate_by(
        detections,
        ["source_id", "frame_number"],
        classes="sort_array(collect_set(class_name))",
    )
    class_set_counts = aggregate_by(frame_classes, ["classes"], frames="count(*)")
    class_pairs = class_set_counts.selectExpr(
        "*", "explode(classes) AS class_a"
    ).selectExpr(
        "frames",
        "class_a",
        "explode(filter(classes, name -> name >= class_a)) AS class_b",
    )
    # A self-pair counts every frame containing the class, so the window max is that class's total.
    return with_sql_columns(
        aggregate_by(
            class_pairs, ["class_a", "class_b"], frames_together="sum(frames)"
        ),
        frames_a="max(frames_together) OVER (PARTITION BY class_a)",
        frames_b="max(frames_together) OVER (PARTITION BY class_b)",
    ).filter("class_a < class_b")


def preview(detections: DataFrame, count: int = 20) -> DataFrame:
    """Return source, class and confidence for up to ``count`` arbitrary rows as a query smoke test."""
    return detections.select("source_id", "class_name", "confidence").limit(count)


def whole_row_preview(detections: DataFrame, count: int = 5) -> DataFrame:
    """Return up to ``count`` arbitrary rows with all columns."""
    return detections.limit(count)
