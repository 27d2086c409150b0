"""Compare the image and video queries with a brute-force reference on the test tables."""

import math
import re
from collections import Counter

import pytest

from sightlake.queries import pictures, streams, warehouse
from sightlake.queries.workspace import RUN_TIMESTAMP
from tests.support import brute_force
from tests.support.compare import assert_rows, collect_dicts, read_table_rows, values


@pytest.fixture(scope="module")
def classes(data_dir):
    return read_table_rows(data_dir, "model_classes")


@pytest.fixture(scope="module")
def files(data_dir, classes):
    media_files = list(
        brute_force.filter_media_files(read_table_rows(data_dir, "media_files"))
    )
    for file in media_files:
        fps, decoded_frames = brute_force.read_media_file(file)
        file["frames_read"] = len(decoded_frames)
        file["frames"] = [
            dict(
                file,
                frame_number=frame_number,
                fps=fps,
                frame_width=len(image[0]),
                frame_height=len(image),
                picture=image,
                boxes=brute_force.find_boxes(image, classes),
            )
            for frame_number, image in list(enumerate(decoded_frames))[::5]
        ]
        file["detections"] = sum(len(frame["boxes"]) for frame in file["frames"])
    return sorted(media_files, key=lambda file: file["file_path"])


@pytest.fixture(scope="module")
def frames(files):
    return [frame for file in files for frame in file["frames"]]


@pytest.fixture(scope="module")
def records(frames):
    return [
        brute_force.build_record(frame, box, RUN_TIMESTAMP)
        for frame in frames
        for box in frame["boxes"]
    ]


@pytest.fixture(scope="module")
def received(data_dir, classes):
    """Return all camera frames keyed by ID, in arrival order. Unreadable frames have no decoded image."""
    camera_frames = sorted(
        read_table_rows(data_dir, "camera_frames"), key=lambda frame: frame["frame_id"]
    )
    for frame in camera_frames:
        image = frame["picture"] = brute_force.decode_camera_frame(frame)
        frame["boxes"] = brute_force.find_boxes(image, classes) if image else []
        frame["fps"] = (
            frame["fps"] if frame["fps"] and math.isfinite(frame["fps"]) else 30.0
        )
        frame.update(source_type="video", source_id=f"camera_{frame['camera_index']}")
    return {frame["frame_id"]: frame for frame in camera_frames}


@pytest.fixture(scope="module")
def camera_records(received):
    sampled_frames = (
        frame for frame in received.values() if frame["frame_number"] % 5 == 0
    )
    return [
        brute_force.build_record(frame, box, None)
        for frame in sampled_frames
        for box in frame["boxes"]
    ]


@pytest.fixture(scope="module")
def reported(data_dir, received):
    return [
        dict(box, picture=image)
        for box in read_table_rows(data_dir, "camera_boxes")
        if (image := received.get(box["frame_id"], {}).get("picture"))
        and brute_force.corners_fit_int32(box)
    ]


def test_media_scan(spark, data_dir, files):
    result_df = pictures.media_scan(spark, data_dir)
    assert collect_dicts(result_df) == [
        {column: file[column] for column in result_df.columns} for file in files
    ]


def test_media_inventory(spark, data_dir):
    extensions = {
        "image": (".jpg", ".jpeg", ".png"),
        "video": (".mp4", ".avi", ".mov", ".mkv"),
    }
    expected = []
    for source_type in extensions:
        sizes = [
            len(file["content"])
            for file in read_table_rows(data_dir, "media_files")
            if file["file_path"].startswith(f"{source_type}s/")
            and file["file_path"].lower().endswith(extensions[source_type])
        ]
        expected.append(
            {"source_type": source_type, "files": len(sizes), "total_bytes": sum(sizes)}
        )
    assert_rows(pictures.media_inventory(spark, data_dir), expected)


@pytest.mark.parametrize("kind", ["image", "video"])
def test_decoded_frames(spark, data_dir, frames, kind):
    query = pictures.image_frames if kind == "image" else pictures.video_frames
    matching_frames = (frame for frame in frames if frame["source_type"] == kind)
    expected = [
        dict(frame, pixels_sha256=brute_force.digest(frame["picture"]))
        for frame in matching_frames
    ]
    assert_rows(query(spark, data_dir), expected)


def test_annotated_media_frames(spark, data_dir, frames):
    def build_expected_row(frame):
        name = frame["source_id"]
        is_image = frame["source_type"] == "image"
        return frame | {
            "output_name": (
                name if is_image else f"annotated_{name.rpartition('.')[0]}.mp4"
            ),
            "output_position": frame["frame_number"] // 5,
            "box_count": len(frame["boxes"]),
            "pixels_sha256": brute_force.digest(
                brute_force.draw_boxes(frame["picture"], frame["boxes"])
            ),
        }

    assert_rows(
        pictures.annotated_media_frames(spark, data_dir),
        map(build_expected_row, frames),
    )


def test_detection_summary(spark, data_dir, files):
    source_totals = [dict(file, scope="source", files=1) for file in files]
    type_totals = [
        {"scope": "kind", "source_type": source_type, "source_id": ""}
        | {
            metric: sum(
                row[metric]
                for row in source_totals
                if row["source_type"] == source_type
            )
            for metric in ("files", "frames_read", "detections")
        }
        for source_type in ("image", "video")
    ]
    assert_rows(
        pictures.detection_summary(spark, data_dir), source_totals + type_totals
    )


def test_classify_media(spark, data_dir, records):
    assert_rows(pictures.classify_media(spark, data_dir), records)


def test_skipped_media(spark, data_dir, files):
    def get_skip_reason(path, content):
        if path.rpartition("/")[0] not in ("images", "videos"):
            return "folder"
        if path not in frame_counts or not content:
            return "empty" if path in frame_counts else "extension"
        if not frame_counts[path]:
            return "unreadable"
        header_frame_count = path.startswith("v") and int.from_bytes(
            content.partition(b"strh")[2][36:40], "little"
        )
        return "cut_off" if frame_counts[path] < header_frame_count else None

    frame_counts = {file["file_path"]: file["frames_read"] for file in files}
    expected = [
        dict(
            file,
            reason=reason,
            size_bytes=len(file["content"]),
            frames_read=frame_counts.get(file["file_path"], 0),
        )
        for file in read_table_rows(data_dir, "media_files")
        if (reason := get_skip_reason(file["file_path"], file["content"]))
    ]
    assert len({row["reason"] for row in expected}) == 5
    assert_rows(pictures.skipped_media(spark, data_dir), expected)


def test_run_history(spark, data_dir, records):
    def get_expected_counts(rows):
        batches = {
            (re.sub(r"[/\\ ]", "_", row["source_id"]), row["batch_window_start"])
            for row in rows
        }
        return len(rows), len(rows), len(batches)

    filtered_records = [
        row
        for row in records
        if row["confidence"] >= 0.5 and row["frame_number"] % 10 == 0
    ]
    assert warehouse.run_history(spark, data_dir).drop(
        "images", "videos"
    ).collect() == [
        (RUN_TIMESTAMP, "model_classes", 0.35, 5, *get_expected_counts(records)),
        (
            "2026-04-02 00:00:00",
            "model_classes",
            0.5,
            10,
            *get_expected_counts(filtered_records),
        ),
    ]


def test_full_refresh(spark, data_dir, records):
    assert_rows(warehouse.full_refresh(spark, data_dir), records)


def test_refresh_images(spark, data_dir, records):
    groups = {}
    for row in records:
        if row["source_type"] == "image":
            groups.setdefault((row["source_id"], row["class_name"]), []).append(row)
    expected = [
        dict(
            rows[0],
            total_objects=len(rows),
            max_confidence=max(r["confidence"] for r in rows),
        )
        for rows in groups.values()
    ]
    assert_rows(warehouse.refresh_images(spark, data_dir), expected)


def test_refresh_videos(spark, data_dir, records):
    groups = {}
    for row in records:
        if row["source_type"] == "video":
            groups.setdefault((row["source_id"], row["batch_window_start"]), []).append(
                row
            )
    expected = [
        dict(
            rows[0],
            total_objects=len(rows),
            frames=len({r["frame_number"] for r in rows}),
        )
        for rows in groups.values()
    ]
    assert_rows(warehouse.refresh_videos(spark, data_dir), expected)


def test_demo_run(spark, data_dir, files):
    candidates = [
        file for file in files if not file["source_id"].lower().endswith(".webm")
    ]
    expected = [
        dict(file, pick_no=rank, rows_loaded=file["detections"])
        for source_type in ("image", "video")
        for rank, file in enumerate(
            [f for f in candidates if f["source_type"] == source_type][:2], 1
        )
    ]
    assert_rows(warehouse.demo_run(spark, data_dir), expected)


def test_media_to_warehouse(spark, data_dir, records):
    loaded_ids = {
        row["detection_id"] for row in read_table_rows(data_dir, "loaded_ids")
    }
    existing_rows = read_table_rows(data_dir, "final_objects") + read_table_rows(
        data_dir, "stage_objects"
    )
    existing_ids = {row["detection_id"] for row in existing_rows}
    new_rows = [
        row for row in records if row["detection_id"] not in loaded_ids | existing_ids
    ]

    final_df = warehouse.media_to_warehouse(spark, data_dir)
    rows_by_id = {row["detection_id"]: row for row in collect_dicts(final_df)}
    assert values(final_df, "detection_id") == sorted(
        existing_ids | {r["detection_id"] for r in new_rows}
    )
    assert all(
        rows_by_id[row["detection_id"]].items() <= row.items() for row in new_rows
    )


def test_detect_objects(spark, data_dir, received):
    expected = [frame | box for frame in received.values() for box in frame["boxes"]]
    assert_rows(pictures.detect_objects(spark, data_dir), expected)


def test_box_mean_color(spark, data_dir, reported):
    expected = [
        box | brute_force.measure_dominant_color(box["picture"], box)
        for box in reported
    ]
    assert_rows(pictures.box_mean_color(spark, data_dir), expected)


def test_annotate_frames(spark, data_dir, classes, received, reported):
    class_names = {entry["class_id"]: entry["class_name"] for entry in classes}
    boxes_by_frame = {
        frame_id: [] for frame_id, frame in received.items() if frame["picture"]
    }
    confident_boxes = [box for box in reported if 0.35 <= box["confidence"] < math.inf]
    for box in sorted(
        confident_boxes, key=lambda box: (-box["confidence"], box["box_id"])
    ):
        class_name = class_names.get(box["class_id"], box["class_id"])
        boxes_by_frame[box["frame_id"]].append(
            dict(box, label=f"{class_name} {round(box['confidence'], 6):.2f}")
        )
    expected = [
        {
            "frame_id": frame_id,
            "box_count": len(boxes),
            "labels": "|".join(box["label"] for box in boxes),
            "pixels_sha256": brute_force.digest(
                brute_force.draw_boxes(received[frame_id]["picture"], boxes)
            ),
        }
        for frame_id, boxes in boxes_by_frame.items()
    ]
    assert_rows(pictures.annotate_frames(spark, data_dir), expected)


def test_stream_camera_detect(spark, data_dir, camera_records):
    staged_df = streams.stream_camera_detect(spark, data_dir)
    assert_rows(staged_df, camera_records, ignore=["ingestion_date"])
    assert staged_df.filter(
        r"NOT ingestion_date RLIKE r'^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'"
    ).isEmpty()


def test_stream_camera_annotate(spark, data_dir, received):
    def format_label(box):
        return f"{box['class_name']} {round(box['confidence'], 6):.2f}"

    expected = [
        dict(
            frame,
            box_count=len(frame["boxes"]),
            labels="|".join(map(format_label, frame["boxes"])),
            pixels_sha256=brute_force.digest(
                brute_force.draw_boxes(frame["picture"], frame["boxes"])
            ),
        )
        for frame in received.values()
        if frame["picture"] and frame["frame_number"] % 5 == 0
    ]
    assert_rows(streams.stream_camera_annotate(spark, data_dir), expected)


def test_media_and_camera_load(spark, data_dir, records, camera_records):
    first_row_by_id = {
        row["detection_id"]: row for row in reversed(records + camera_records)
    }
    loaded_ids = {
        row["detection_id"] for row in read_table_rows(data_dir, "loaded_ids")
    }
    expected = [
        row
        for detection_id, row in first_row_by_id.items()
        if detection_id not in loaded_ids
    ]
    assert_rows(
        streams.media_and_camera_load(spark, data_dir),
        expected,
        ignore=["ingestion_date"],
    )


def test_stream_camera_to_warehouse(spark, data_dir, camera_records):
    first_row_by_id = {row["detection_id"]: row for row in reversed(camera_records)}
    assert len(first_row_by_id) < len(camera_records)
    loaded_df = streams.stream_camera_to_warehouse(spark, data_dir)
    assert_rows(loaded_df, first_row_by_id.values(), ignore=["ingestion_date"])


def test_stream_camera_summary(spark, data_dir, received):
    totals = {frame["source_id"]: Counter() for frame in received.values()}
    for frame in received.values():
        counts = totals[frame["source_id"]]
        counts["source_id"] = frame["source_id"]
        counts["frames_read" if frame["picture"] else "frames_failed"] += 1
        if frame["picture"] and frame["frame_number"] % 5 == 0:
            counts.update(frames_sampled=1, detections=len(frame["boxes"]))
    assert_rows(streams.stream_camera_summary(spark, data_dir), totals.values())
