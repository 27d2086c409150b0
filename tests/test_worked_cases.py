"""Test reports and audits against hand-computed results, covering ties, nulls and boundary values."""

import math

import pytest

from sightlake.queries import boxes, detections, staging, warehouse
from sightlake.schema import RECORD_COLUMNS, STORED_SCHEMA
from sightlake.sources.staging import string_schema
from tests.support import media
from tests.support.rows import (
    RAW_BOX_SCHEMA,
    TIMESTAMP,
    stringify_record,
    detection,
    make_raw_box,
    write_parquet,
)

BOX = (20, 30, 60, 110)
# The first 32 hex digits of the SHA-256 hash of "yard.avi|310|0|0".
YARD_ID = "29e69b80e4f96521ac53938400e65937"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query over the given tables, and return its rows as a set of tuples."""

    def run_query(query, staging_rows=(), loaded_ids=(), raw_boxes=(), **stored_tables):
        lines = [
            {"line_id": i, "run_no": 1, **stringify_record(row)}
            for i, row in enumerate(staging_rows)
        ]
        tables = {
            "staging_rows": (
                lines,
                f"line_id long, run_no int, {string_schema(RECORD_COLUMNS)}",
            ),
            "loaded_ids": (
                [{"detection_id": loaded_id} for loaded_id in loaded_ids],
                "detection_id string",
            ),
            "raw_boxes": (raw_boxes, RAW_BOX_SCHEMA),
            "model_classes": (media.CLASSES, media.CLASS_SCHEMA),
            **{name: (rows, STORED_SCHEMA) for name, rows in stored_tables.items()},
        }
        for name, (rows, schema) in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", rows, schema)
        result_rows = list(map(tuple, query(spark, str(tmp_path)).collect()))
        assert len(set(result_rows)) == len(result_rows)
        return set(result_rows)

    return run_query


def test_boxes_to_window_counts(run):
    rows = [
        make_raw_box(1, BOX, pass_id=1, frame_number=249),
        make_raw_box(2, BOX, pass_id=2, frame_number=250),
        make_raw_box(3, BOX, pass_id=3, frame_number=250, source_path="other/yard.avi"),
        make_raw_box(4, (5, 5, 5, 9), pass_id=4, frame_number=500),
        make_raw_box(5, BOX, pass_id=5, frame_number=500),
        make_raw_box(6, BOX, pass_id=6, frame_number=999_996, fps=100_000.0),
        make_raw_box(7, BOX, pass_id=7, source_path="site/NA"),
        make_raw_box(8, BOX, pass_id=8, source_type="image"),
    ]
    actual = run(boxes.boxes_to_window_counts, raw_boxes=rows)
    assert actual == {("yard.avi", 0, 10, 1), ("yard.avi", 10, 20, 2)}


def test_confidence_threshold_sweep(run):
    scores = [(1, 0.35), (1, 0.95), (2, 0.3499), (3, math.nan), (3, math.inf)]
    rows = [
        make_raw_box(i, BOX, pass_id=pass_id, confidence=score)
        for i, (pass_id, score) in enumerate(scores)
    ]
    rows.append(make_raw_box(9, BOX, class_id=77, confidence=0.04))
    assert run(boxes.confidence_threshold_sweep, raw_boxes=rows) == {
        *((0, percent, "person", 3, 2) for percent in range(5, 35, 5)),
        (0, 35, "person", 2, 1),
        *((0, percent, "person", 1, 1) for percent in range(40, 100, 5)),
        *((77, percent, "77", 0, 0) for percent in range(5, 100, 5)),
    }


def test_source_name_collisions(run):
    frames = [
        ("a/x", 0),
        ("B/x/", 0),
        ("B/x", 5),
        ("a/y", 0),
        ("b/y", 5),
        ("a/twice", 0),
        ("a/twice/", 0),
    ]
    rows = [
        make_raw_box(i, BOX, pass_id=i, source_path=path, frame_number=frame_number)
        for i, (path, frame_number) in enumerate(frames)
    ]
    assert run(boxes.source_name_collisions, raw_boxes=rows) == {
        ("x", 2, "B/x", 3, 1),
        ("y", 2, "a/y", 2, 0),
    }


def test_coercion_losses(run):
    raw_values = [None, "N/A", "1d", "inf", "2147483648", "12.7", "1e2", " 42 "]
    actual = run(
        staging.coercion_losses,
        [detection("a", width=value, fps=value) for value in raw_values],
    )
    assert len(actual) == 24
    assert {row for row in actual if row[-1] < 8} == {
        ("width", 2, 3, 1, 2),
        ("fps", 2, 1, 0, 5),
    }


def test_duplicate_id_conflicts(run):
    rows = [
        detection("same", width="40", position_region=None),
        detection("lost", confidence=2),
        detection("same", width="40.0", position_region="NA", ingestion_date="later"),
        detection("lost"),
        detection("single"),
        detection("single", class_name=None),
        detection("all bad", height=0),
        detection("all bad", height=-1),
    ]
    assert run(staging.duplicate_id_conflicts, rows) == {
        ("same", 2, 1, 0, 2, False),
        ("lost", 2, 2, 1, 1, True),
        ("all bad", 2, 2, 6, 0, False),
    }


def test_load_reconciliation(run):
    actual = run(
        staging.load_reconciliation,
        [
            detection("everywhere"),
            detection("b"),
            detection("B"),
            detection("invalid", height=0),
        ],
        ["everywhere", "invalid", "invalid"],
        stage_objects=[detection("everywhere")] * 2,
        final_objects=[detection("everywhere"), detection("never noted")],
    )
    assert actual == {
        (True, True, True, True, 1, "everywhere"),
        (True, False, False, False, 2, "B"),
        (False, True, False, False, 1, "invalid"),
        (False, False, False, True, 1, "never noted"),
    }


def test_blocked_corrections(run):
    detection_ids = ["newer", "same day", "only the date", "not noted"]
    actual = run(
        staging.blocked_corrections,
        [
            detection(
                "newer", ingestion_date="2027", position_region=None, source_id="moved"
            ),
            detection("same day", dom_r=1),
            detection("only the date", ingestion_date="2027"),
            detection("not noted", ingestion_date="2027", dom_r=1),
            detection("undated", dom_r=1),
        ],
        [*detection_ids[:3], "newer", "undated"],
        final_objects=[
            *map(detection, detection_ids),
            detection("undated", ingestion_date=None),
        ],
    )
    assert actual == {
        ("newer", "moved", TIMESTAMP, "2027", "source_id,position_region"),
        ("undated", "yard.avi", None, TIMESTAMP, "dom_r"),
    }


def test_merge_change_summary(run):
    nan_and_null_row = detection("odd", fps=math.nan, position_region=None)
    target_rows = [
        nan_and_null_row,
        *map(detection, ["alone", "older", "redated", "moves"]),
    ]
    staged_rows = [
        nan_and_null_row,
        detection("older", ingestion_date=None, dom_r=1),
        detection("redated", ingestion_date="2027"),
        detection("moves", source_id="gate.avi"),
        *[detection("new")] * 2,
    ]
    actual = run(
        warehouse.merge_change_summary,
        final_objects=target_rows,
        stage_objects=staged_rows,
    )
    assert actual == {("yard.avi", 1, 1, 3), ("gate.avi", 0, 1, 0)}


def test_derived_column_audit(run):
    rows = [
        detection(
            YARD_ID, center_y_norm=0.3501, timestamp_sec=12.4003, position_region=None
        ),
        detection(
            "wrong id",
            fps=0.0,
            timestamp_sec=0.0,
            bbox_area_ratio=math.nan,
            dom_r=255,
            dom_b=0,
        ),
    ]
    assert {
        row[:2] for row in run(detections.derived_column_audit, final_objects=rows)
    } == {
        (YARD_ID, "timestamp_sec"),
        (YARD_ID, "position_region"),
        ("wrong id", "detection_id"),
        ("wrong id", "bbox_area_ratio"),
        ("wrong id", "dominant_color_name"),
    }


def test_class_cooccurrence(run):
    occurrences = [("a", 0, "cat"), ("a", 0, "cat"), ("a", 0, "Dog"), ("a", 5, "cat")]
    occurrences += [("b", 5, "Dog"), ("b", 0, "cat")]
    rows = [
        detection("", source_id=source, frame_number=n, class_name=name)
        for source, n, name in occurrences
    ]
    assert run(detections.class_cooccurrence, final_objects=rows) == {
        ("Dog", "cat", 1, 2, 3)
    }


def test_source_catalog(run):
    rows = [
        detection("a", class_name="cat", ingestion_date="31/01/2020"),
        detection("b", class_name="Dog"),
        detection("c", source_type="image", ingestion_date=None),
    ]
    assert run(detections.source_catalog, final_objects=rows) == {
        ("video", "yard.avi", 2, 1, 2, "Dog", "31/01/2020"),
        ("image", "yard.avi", 1, 1, 1, "person", None),
    }


def test_peak_persons_by_window(run):
    rows = [
        detection("", frame_number=frame_number) for frame_number in (9, 9, 7, 7, 5)
    ]
    rows += [
        detection("", frame_number=9, class_name="Person"),
        detection("", source_type="image"),
    ]
    rows += [detection("", batch_window_start=20, class_name="cat")]
    assert run(detections.peak_persons_by_window, final_objects=rows) == {
        ("yard.avi", 10, 5, 3, 2, 7)
    }


def test_regions_by_class(run):
    rows = [
        *map(detection, "ab"),
        detection("c", position_region=None),
        detection("d", class_name=""),
    ]
    assert run(detections.regions_by_class, final_objects=rows) == {
        ("person", "middle-left", 2, 2 / 3),
        ("person", None, 1, 1 / 3),
        ("", "middle-left", 1, 1.0),
    }


def test_top_detections_by_class(run):
    rows = [*map(detection, "kjihgfedcbA"), detection("z", confidence=0.9)]
    rows.append(detection("0", confidence=math.nan))
    actual = run(detections.top_detections_by_class, final_objects=rows)
    assert {row[1:3] for row in actual} == set(enumerate("zAbcdefghi", 1))


def test_distinct_persons_by_video(run):
    # The second box has an IoU of exactly 0.3 with the first; the third exceeds the max frame gap by one.
    frame_boxes = [
        (0, (0, 0, 10, 10)),
        (10, (0, 0, 3, 10)),
        (21, (0, 0, 3, 10)),
        (22, (0, 0, 11, 10)),
    ]
    rows = [
        detection(str(frame_number), box, frame_number=frame_number)
        for frame_number, box in frame_boxes
    ]
    assert run(detections.distinct_persons_by_video, final_objects=rows) == {
        ("yard.avi", 3, 4, 10, 10 / 3)
    }


def test_related_object_flags(run):
    rows = [
        detection("left", (0, 0, 10, 10)),
        detection("right", (10, 0, 20, 10), has_cellphone=True),
        detection("shared", (9, 9, 11, 12), class_name="backpack"),
        detection("below", (0, 10, 20, 12), class_name="cell phone"),
        detection("reversed", (20, 10, 0, 0), class_name="cell phone"),
    ]
    assert run(detections.related_object_flags, final_objects=rows) == {
        ("left", True, False, 1),
        ("right", True, False, 1),
        ("shared", False, False, 3),
        ("below", False, False, 1),
        ("reversed", False, False, 0),
    }
