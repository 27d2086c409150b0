"""Tests for exporting annotated media to files, using stub encoders."""

from pathlib import Path

import numpy as np

from sightlake.plans.classify import detect_in_media
from sightlake.plans.export import Encoders, export_media
from sightlake.sources.annotations import with_output_columns
from sightlake.sources.media import media_from_folders
from tests.support import media
from tests.support.compare import collect_dicts


def test_exports_one_file_per_source_at_original_resolution(spark, tmp_path, settings):
    def draw_label(image, text, x, y):
        image[y, x] = len(text)

    raw_encoders = Encoders(
        lambda image, name: image.tobytes(),
        lambda frames, fps: map(bytes, frames),
        draw_label,
    )
    files = {
        "images/gate.png": media.png(media.make_walking_person_frames(1)[0]),
        "videos/walk.avi": media.encode_avi(
            media.make_walking_person_frames(16), rate=12
        ),
        "videos/walk.mov": media.encode_avi([media.make_scene()]),
    }
    media.write_files(tmp_path, files)
    media_df = media_from_folders(
        spark, str(tmp_path / "images"), str(tmp_path / "videos")
    )
    output_dir = tmp_path / "for people"
    manifest = collect_dicts(
        export_media(
            with_output_columns(detect_in_media(media_df, settings, draw=True), 5),
            str(output_dir),
            raw_encoders,
        )
    )

    entries_by_path = {
        str(
            Path(entry["file_path"].removeprefix("file:")).relative_to(output_dir)
        ): entry
        for entry in manifest
    }
    assert {
        path: (entry["fps"], entry["frames"], entry["boxes"])
        for path, entry in entries_by_path.items()
    } == {
        "images/png/gate.png": (0, 1, 1),
        "videos/avi/annotated_walk.mp4": (12, 4, 4),
        "videos/mov/annotated_walk.mp4": (25, 1, 0),
    }
    video_frames = np.fromfile(
        output_dir / "videos/avi/annotated_walk.mp4", np.uint8
    ).reshape(4, 22, 30, 3)
    assert np.argwhere(video_frames[..., 0] == len("person 1.00")).tolist() == [
        [n, 20, 5 * n] for n in range(4)
    ]
