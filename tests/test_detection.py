"""Tests for detection runs on media folders, including user-supplied models and decoders."""

import math
from dataclasses import replace

import numpy as np
import pytest

from sightlake.operators import detection, frames
from sightlake.plans.classify import classify_media, detect_in_media
from sightlake.schema import CAMERA_SCHEMA
from sightlake.sources.annotations import AnnotationStore
from sightlake.sources.media import list_media, media_from_folders, media_inventory
from sightlake.sources.models import load_detector
from sightlake.sources.staging import read_typed_staging
from sightlake.vision.decoding import Decoders
from sightlake.vision.detectors import Detector, color_key_predictor
from sightlake.vision.network import PADDING_VALUE, letterbox
from tests.support import media
from tests.support.compare import collect_dicts, values
from tests.support.network import make_stub_network
from tests.support.rows import make_df

PERSON_WITH_BACKPACK = media.make_scene(
    (media.PERSON, (2, 2, 10, 20)), (media.BACKPACK, (8, 6, 14, 12))
)


def make_media_df(spark, root, files):
    media.write_files(root, files)
    return media_from_folders(spark, str(root / "images"), str(root / "videos"))


def detect_boxes(spark, image, detector):
    camera_df = make_df(spark, [media.make_camera_frame(1, 0, image)], CAMERA_SCHEMA)
    return detection.explode_boxes(detection.detect_frames(camera_df, detector))


def test_preserves_special_characters_in_file_names(spark, tmp_path):
    names = ["50%20 + é.JPG", "a b+c%.PNG", 'q,"x"=.bmp', "back\\slash.jpeg"]
    ignored = ["notes.txt", "old/gate.png", "old/gate.jpg", "clip.avi"]
    files = {
        f"images/{name}": media.png(PERSON_WITH_BACKPACK) for name in names + ignored
    }
    media_df = make_media_df(spark, tmp_path / "my media", files)
    assert values(list_media(media_df), "source_id") == sorted(names)
    assert (
        values(frames.decode_media(list_media(media_df)), "pixels")
        == [PERSON_WITH_BACKPACK.tobytes()] * 4
    )
    assert values(media_inventory(media_df), "source_type", "files") == [
        ("image", 5),
        ("video", 0),
    ]


def test_reads_hidden_files_and_records_skipped_files(
    spark, tmp_path, settings, caplog
):
    readable = dict.fromkeys(
        ["_DSC0001.png", "_DSC0002.JPG", ".h.png"], media.png(PERSON_WITH_BACKPACK)
    )
    invalid = {
        "empty.png": b"",
        "empty.jpg": b"",
        "junk.png": b"?",
        "archive.zip": b"?",
        "old/b.png": b"?",
    }
    media.write_files(tmp_path / "images", readable | invalid)
    media_df = make_media_df(spark, tmp_path, {})
    assert values(list_media(media_df), "source_id") == sorted(
        [*readable, *list(invalid)[:3]]
    )

    run = classify_media(media_df, settings, str(tmp_path / "staging"))
    assert values(
        run.summary.filter("scope = 'source' AND detections = 2"), "source_id"
    ) == sorted(readable)
    skipped_rows = spark.read.parquet(f"{tmp_path}/staging/_runs/*/skipped").collect()
    assert {
        row.file_path.removeprefix(f"file:{tmp_path}/"): row.reason
        for row in skipped_rows
    } == {
        "images/empty.png": "empty",
        "images/empty.jpg": "empty",
        "images/junk.png": "unreadable",
        "images/archive.zip": "extension",
        "images/old/b.png": "folder",
        "videos/": "missing_folder",
    }
    assert "junk.png" in caplog.text and "videos/ is missing" in caplog.text


def test_decodes_jpeg_from_folder_without_custom_decoder(spark, tmp_path):
    solid_image = media.make_scene((media.PERSON, (0, 0, 30, 22)))
    media.write_files(
        tmp_path,
        {"plain.bmp": media.bmp(solid_image), "images/junk.jpg": b"no picture"},
    )
    image_io = spark._jvm.javax.imageio.ImageIO
    java_file = spark._jvm.java.io.File
    image_io.write(
        image_io.read(java_file(f"{tmp_path}/plain.bmp")),
        "jpg",
        java_file(f"{tmp_path}/images/a.jpg"),
    )

    [decoded] = frames.decode_media(
        list_media(make_media_df(spark, tmp_path, {}))
    ).collect()
    assert np.frombuffer(decoded.pixels, np.uint8).tolist() == pytest.approx(
        solid_image.ravel().tolist(), abs=3
    )


def test_runs_overwrite_or_append_and_report_file_counts(spark, tmp_path, settings):
    files = {
        "images/gate.png": media.png(PERSON_WITH_BACKPACK),
        "images/cut.png": media.png(PERSON_WITH_BACKPACK)[:-9],
        "videos/walk.avi": media.encode_avi(media.make_walking_person_frames(7)),
    }
    media_df = make_media_df(spark, tmp_path, files)
    staging_dir = str(tmp_path / "staging")
    summary_df = classify_media(
        media_df, replace(settings, min_confidence=1), staging_dir, mode="images"
    ).summary
    type_totals_df = summary_df.filter("scope = 'kind'")
    assert values(type_totals_df, "source_type", "files", "detections") == [
        ("image", 2, 1),
        ("video", 0, 0),
    ]

    classify_media(
        media_df,
        replace(settings, frame_step=3),
        staging_dir,
        mode="videos",
        append=True,
    )
    staged_rows = values(
        read_typed_staging(spark, staging_dir), "class_name", "frame_number"
    )
    assert staged_rows == [("backpack", 0), ("person", 0), ("person", 3), ("person", 6)]


def test_later_run_overwrites_annotations_only_for_its_sources(
    spark, tmp_path, settings
):
    store = AnnotationStore(spark, str(tmp_path / "annotated"))
    initial_files = {
        "images/a.png": media.png(PERSON_WITH_BACKPACK),
        "videos/b.avi": media.encode_avi(media.make_walking_person_frames(11)),
    }
    for name, files in (
        ("first", initial_files),
        ("second", {"videos/b.avi": media.encode_avi([media.make_scene()] * 6)}),
    ):
        store.write(
            detect_in_media(
                make_media_df(spark, tmp_path / name, files), settings, draw=True
            ),
            5,
        )
    assert values(store.read(), "output_name", "output_position", "labels") == [
        ("a.png", 0, [("backpack 1.00", 8, 20), ("person 0.92", 2, 20)]),
        ("annotated_b.mp4", 0, []),
        ("annotated_b.mp4", 1, []),
    ]


def test_long_video_is_split_across_tasks(spark, tmp_path, settings, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    files = {
        "videos/50%20 #é?.avi": media.encode_avi(
            media.make_walking_person_frames(1100)
        ),
        "videos/junk.avi": b"no video",
    }
    media_df = make_media_df(spark, tmp_path, files)
    unsplit_df = detection.detect_media(media_df, settings.detector, draw=True)
    split_df = detection.detect_media(
        media_df, settings.detector, draw=True, long_video_bytes=1
    )
    assert sorted(collect_dicts(split_df), key=str) == sorted(
        collect_dicts(unsplit_df), key=str
    )
    assert (
        len(set(values(split_df.selectExpr("spark_partition_id() AS task"), "task")))
        > 2
    )


def test_supports_custom_detector(spark):
    predictions = [
        (7, 0.5, -5, -5, -1, 9),
        (0, 0.35, 0, 0, 3.5, 1),
        (0, 0.34, 0, 0, 1, 1),
    ]
    predictions += [(0, math.nan, 0, 0, 1, 1), (0, 0.9, math.nan, 0, 1, 1)]
    detector = Detector(lambda: lambda image: np.array(predictions), {0: "person"})
    red_image = media.make_scene(((0, 0, 255), (0, 0, 30, 22)))
    assert values(
        detect_boxes(spark, red_image, detector),
        "local_object_id",
        "class_name",
        "mean_r",
    ) == [
        (0, "7", None),
        (1, "person", 255.0),
    ]


def test_detector_supports_batch_inference(spark):
    def predict(images):
        return [[(len(images), 1.0, 0, 0, image.shape[1], 1)] for image in images]

    camera_frames = [
        media.make_camera_frame(n, n, media.make_scene(width=n)) for n in range(1, 6)
    ]
    detector = Detector(lambda: predict, {}, batch_size=3)
    detected_df = detection.detect_frames(
        make_df(spark, camera_frames, CAMERA_SCHEMA).coalesce(1), detector
    )
    actual = values(detection.explode_boxes(detected_df), "frame_id", "x2", "class_id")
    assert actual == [(1, 1, 3), (2, 2, 3), (3, 3, 3), (4, 4, 2), (5, 5, 2)]


def test_supports_custom_decoders(spark, tmp_path):
    decoders = Decoders(
        other_images=lambda content: np.zeros((len(content), 2, 3), np.uint8),
        other_videos=lambda file: (0, np.zeros((len(file.read()), 1, 2, 3), np.uint8)),
    )
    media_df = list_media(
        make_media_df(
            spark, tmp_path, {"images/a.webp": b"123", "videos/b.mp4": b"123456"}
        )
    )
    decoded_df = frames.decode_media(media_df, decoders=decoders)
    assert values(decoded_df, "fps", "frame_number", "frame_height") == [
        (0, 0, 3),
        (30, 0, 1),
        (30, 5, 1),
    ]


def test_classes_can_share_a_key_color():
    predict = color_key_predictor(
        {4: media.BACKPACK[::-1], 5: media.BACKPACK[::-1], 6: (-1, 0, 999)}
    )
    assert list(predict(PERSON_WITH_BACKPACK)) == [
        (4, 1.0, 8, 6, 14, 12),
        (5, 1.0, 8, 6, 14, 12),
    ]


def test_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        load_detector(spark, str(tmp_path / "absent.onnx"))


def test_onnx_detector_applies_nms_and_rescales_boxes(spark, tmp_path):
    candidates = [
        (20, 30, 20, 10, 0.5, 0.1),
        (20, 30, 20, 9, 0.45, 0.1),
        (20, 30, 20, 10, 0.1, 0.75),
        (50, 30, 8, 8, 0.2, 0.3),
    ]
    (tmp_path / "net.onnx").write_bytes(
        make_stub_network(candidates, 64, {0: "mug", 1: "jug"})
    )
    boxes_df = detect_boxes(
        spark,
        media.make_scene(width=128, height=64),
        load_detector(spark, f"{tmp_path}/net.onnx"),
    )
    assert values(boxes_df, "class_name", "confidence", "x1", "y1", "x2", "y2") == [
        ("jug", 0.75, 20, 18, 60, 38),
        ("mug", 0.5, 20, 18, 60, 38),
    ]


def test_letterbox_preserves_aspect_ratio_with_padding():
    canvas, scale, margin = letterbox(np.uint8([[[0] * 3, [200] * 3]]), 4, 4)
    assert (scale.tolist(), margin.tolist()) == ([2, 2], [0, 1])
    assert canvas[:, :, 0].tolist() == [
        [PADDING_VALUE] * 4,
        *[[0, 50, 150, 200]] * 2,
        [PADDING_VALUE] * 4,
    ]
