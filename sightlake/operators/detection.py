"""Batch inference: run a detector over frames and media, and convert its boxes to records.

The detector is loaded once per task. Boxes are stored in an array column on their frame's row, so
numbering them needs no shuffle. Pixels return to the JVM only when annotated frames are requested.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit

from sightlake.functions import naming
from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.numbers import INT_MAX, INT_MIN, round_binary
from sightlake.operators.enrichment import MEANS, RAW_CORNERS, clip_boxes, to_records
from sightlake.operators.frames import (
    FILE_COLUMNS,
    FRAME_TYPES,
    IS_READABLE,
    Step,
    make_decode_step,
    map_frames,
)
from sightlake.runtime import repartition_if_small
from sightlake.schema import FRAME_STEP, MIN_CONFIDENCE, SOURCE_COLUMNS, to_ddl
from sightlake.sources.media import BYTES_PER_TASK, sum_by_source_type, with_skip_reason
from sightlake.vision.boxes import mean_colors, outlined
from sightlake.vision.decoding import Decoders
from sightlake.vision.detectors import Detector, RawBox

_BOXES_TYPE = """array<struct<
    class_id: bigint, class_name: string, confidence: double,
    x1: double, y1: double, x2: double, y2: double, mean_r: double, mean_g: double, mean_b: double
>>"""
_RAW_BOX_FIELDS = [
    ("class_id", np.int64),
    *((name, np.float64) for name in ("confidence", *RAW_CORNERS)),
]
_BOX_DTYPE = np.dtype(
    [*_RAW_BOX_FIELDS, ("class_name", object), *((name, np.float64) for name in MEANS)]
)
_FRAMES_PER_SEGMENT = 256


def detect_frames(
    frames_df: DataFrame,
    detector: Detector,
    min_confidence: float = MIN_CONFIDENCE,
    draw: bool = False,
) -> DataFrame:
    """Replace each frame's ``pixels`` with its detected ``boxes``, sorted by descending confidence.

    ``boxes`` is null for unreadable frames. If ``draw`` is set, ``pixels`` is kept with the boxes
    drawn on it. Also supports streaming DataFrames.
    """
    validated_df = with_sql_columns(
        frames_df, pixels=f"IF({IS_READABLE}, pixels, NULL)"
    )
    column_types = {
        name: dtype for name, dtype in frames_df.dtypes if draw or name != "pixels"
    }
    detect = _make_detect_step(detector, min_confidence, draw)
    return map_frames(
        validated_df, [detect], to_ddl({**column_types, "boxes": _BOXES_TYPE})
    )


def detect_media(
    media_df: DataFrame,
    detector: Detector,
    min_confidence: float = MIN_CONFIDENCE,
    frame_step: int = FRAME_STEP,
    decoders: Decoders = Decoders(),
    draw: bool = False,
    long_video_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Decode media and run detection, returning a ``FRAME_TYPES`` row with ``boxes`` per sampled frame.

    A skipped or unreadable file produces one row with ``frames_read`` 0 and its ``fault``. ``pixels``
    is returned, with the boxes drawn, only if ``draw`` is set. Files are processed in the task that
    reads them, and a table with inline ``content`` is scanned once. A long video read from a folder
    would cause a straggler, so its task only decodes and its frames are repartitioned for inference.
    """
    decode = make_decode_step(frame_step, decoders)
    detect = _make_detect_step(detector, min_confidence, draw)
    column_types = {
        name: dtype for name, dtype in FRAME_TYPES.items() if draw or name != "pixels"
    }
    schema = to_ddl({**column_types, "boxes": _BOXES_TYPE})

    is_long_video = f"(content IS NULL AND source_type = 'video' AND size_bytes > {long_video_bytes})"
    regular_files_df = with_skip_reason(media_df.filter(f"NOT {is_long_video}")).select(
        *FILE_COLUMNS
    )
    detected_df = map_frames(
        repartition_if_small(regular_files_df), [decode, detect], schema
    )
    if not media_df.schema["content"].nullable:
        return detected_df
    long_videos_df = with_skip_reason(media_df.filter(is_long_video)).select(
        *FILE_COLUMNS
    )
    long_video_frames_df = (
        map_frames(long_videos_df, [decode], to_ddl(FRAME_TYPES))
        .repartition("source_id", expr(f"frame_number div {_FRAMES_PER_SEGMENT}"))
        .sortWithinPartitions("source_id", "frame_number")
    )
    return detected_df.union(map_frames(long_video_frames_df, [detect], schema))


def explode_boxes(detected_df: DataFrame) -> DataFrame:
    """Return one row per box, with its ``local_object_id`` and the other columns of its frame."""
    exploded_df = detected_df.selectExpr(
        "*", "posexplode(boxes) AS (local_object_id, box)"
    )
    return exploded_df.select("*", "box.*").drop("boxes", "box")


def build_detection_records(
    detected_df: DataFrame,
    detected_at: str | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one record per detected box, timestamped with ``detected_at`` or the current time."""
    timestamp = current_timestamp() if detected_at is None else lit(detected_at)
    return to_records(
        clip_boxes(explode_boxes(detected_df)).withColumn("detected_at", timestamp),
        passthrough_cols,
    )


def with_labels(detected_df: DataFrame) -> DataFrame:
    """Add a ``labels`` column with the text and position of each box's label."""
    rounded_scores_sql = (
        f"transform(boxes.confidence, score -> {round_binary('score', 6)})"
    )
    label_sql = f"""named_struct(
        'text', {naming.label_text("box.class_name", "score")},
        'x', greatest(int(rint(box.x1)), 0),
        'y', {naming.label_baseline("greatest(int(rint(box.y1)), 0)")}
    )"""
    return with_sql_columns(
        detected_df,
        labels=f"zip_with(boxes, {rounded_scores_sql}, (box, score) -> {label_sql})",
    )


def detection_summary(detected_df: DataFrame) -> DataFrame:
    """Count the files, frames and boxes in ``detect_media`` output at the 'source' and 'kind' scopes."""
    sum_exprs = {
        name: f"sum({name})" for name in ("files", "frames_read", "detections")
    }
    by_source_df = aggregate_by(
        _select_detection_metrics(detected_df), SOURCE_COLUMNS, **sum_exprs
    )
    # Rolling up the per-source totals by type lets both share one shuffle, so inference runs once.
    by_type_df = with_sql_columns(
        sum_by_source_type(by_source_df.drop("source_id")),
        scope="'kind'",
        source_id="''",
    )
    return by_source_df.selectExpr("'source' AS scope", "*").unionByName(by_type_df)


def skipped_files(detected_df: DataFrame) -> DataFrame:
    """Return each file that ``detect_media`` skipped or only partially read, with the ``reason``."""
    return detected_df.filter("fault IS NOT NULL").select("fault.*")


def _select_detection_metrics(detected_df: DataFrame) -> DataFrame:
    return detected_df.filter(
        "fault IS NULL OR fault.reason NOT IN ('folder', 'extension')"
    ).selectExpr(
        *SOURCE_COLUMNS,
        "IF(frame_number > 0, 0L, 1L) AS files",
        "frames_read",
        "coalesce(array_size(boxes.class_id), 0L) AS detections",
    )


def _make_detect_step(detector: Detector, min_confidence: float, draw: bool) -> Step:
    def detect(frames: Iterable[dict]) -> Iterator[dict]:
        predict = None
        for batch in batched(frames, detector.batch_size or 1):
            if readable_frames := [frame for frame in batch if "picture" in frame]:
                predict = predict or detector.load()
                images = [frame["picture"] for frame in readable_frames]
                predictions = (
                    predict(images) if detector.batch_size else map(predict, images)
                )
                for frame, raw_boxes in zip(readable_frames, predictions, strict=True):
                    _attach_boxes(
                        frame,
                        *_filter_and_rank_boxes(raw_boxes, min_confidence),
                        detector,
                        draw,
                    )
            yield from batch

    return detect


def _filter_and_rank_boxes(
    raw_boxes: Iterable[RawBox], min_confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Filter boxes by confidence and corner range, and sort them by descending confidence.

    Ties are broken by ascending class id. Return the class ids and an array of scores and corners.
    """
    box_array = np.array(
        raw_boxes if isinstance(raw_boxes, np.ndarray) else list(raw_boxes), object
    ).reshape(-1, 6)
    class_ids = box_array[:, 0].astype(np.int64)
    box_values = box_array[:, 1:].astype(np.float64)
    scores = box_values[:, 0]
    corners = box_values[:, 1:]
    valid_mask = (scores >= min_confidence) & (scores < np.inf)
    valid_mask &= ((corners >= INT_MIN) & (corners <= INT_MAX)).all(axis=1)
    sort_indices = np.lexsort((*corners.T[::-1], class_ids, -scores))
    sort_indices = sort_indices[valid_mask[sort_indices]]
    return class_ids[sort_indices], box_values[sort_indices]


def _attach_boxes(
    frame: dict,
    class_ids: np.ndarray,
    box_values: np.ndarray,
    detector: Detector,
    draw: bool,
) -> None:
    """Set the frame's ``boxes`` with class names and mean colours, then draw them if ``draw`` is set."""
    frame["boxes"] = boxes = np.empty(len(class_ids), _BOX_DTYPE)
    if len(boxes):
        corners = np.rint(box_values[:, 1:])
        unique_ids, inverse_indices = np.unique(class_ids, return_inverse=True)
        class_names = np.array(
            [
                detector.class_names.get(class_id, str(class_id))
                for class_id in unique_ids.tolist()
            ],
            object,
        )
        means = mean_colors(frame["picture"], corners)[1]
        for field, values in zip(
            _BOX_DTYPE.names,
            (class_ids, *box_values.T, class_names[inverse_indices], *means.T),
        ):
            boxes[field] = values
        if draw:
            frame["picture"] = outlined(frame["picture"], corners)
