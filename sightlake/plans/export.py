"""Export annotated frames as image and video files using user-supplied codecs."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame

from sightlake.operators.frames import Step, map_frames
from sightlake.sources import filesystem
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.task_files import TaskFileSystem, shorten_file_name

_FILE_COLUMNS = ("source_type", "source_id", "output_name", "fps")
_MANIFEST_SCHEMA = """
    source_type string, source_id string, file_path string, fps double,
    frames bigint, boxes bigint, size_bytes bigint
"""


@dataclass(frozen=True)
class Encoders:
    """Callbacks for encoding media and drawing labels. The library bundles no codecs or fonts.

    ``image`` takes an image and its file name and returns the encoded bytes. ``video`` takes
    frames and a frame rate and yields the encoded chunks in order. ``label`` draws text on an
    image in place, with the text's bottom-left corner at (x, y).
    """

    image: Callable[[np.ndarray, str], bytes]
    video: Callable[[Iterable[np.ndarray], float], Iterable[bytes]]
    label: Callable[[np.ndarray, str, int, int], None]


def export_media(annotated: DataFrame, folder: str, encoders: Encoders) -> DataFrame:
    """Write one file per ``AnnotationStore`` source at its original resolution and return the manifest.

    Files go to ``images`` and ``videos`` under ``folder``, in a subfolder per source extension to
    avoid collisions between identical stems. Each video's frames are streamed through a single task.
    """
    spark = annotated.sparkSession
    root = filesystem.qualify_path(spark, folder)
    frames = annotated.select(
        *_FILE_COLUMNS,
        "output_position",
        "frame_width",
        "frame_height",
        "labels",
        "pixels",
    )
    sorted_frames = frames.repartition("source_id").sortWithinPartitions(
        *_FILE_COLUMNS, "output_position"
    )

    manifest = Snapshots(spark, f"{root}/manifest")
    manifest.write(
        map_frames(sorted_frames, [_make_writer(root, encoders)], _MANIFEST_SCHEMA)
    )
    return manifest.read()


def _make_writer(root: str, encoders: Encoders) -> Step:
    def draw_labels(
        frames: Iterable[dict], manifest_entry: dict
    ) -> Iterator[np.ndarray]:
        for frame in frames:
            image = frame["picture"].copy()
            for label in reversed(frame["labels"]):
                encoders.label(image, label["text"], label["x"], label["y"])
            manifest_entry["frames"] += 1
            manifest_entry["boxes"] += len(frame["labels"])
            yield image

    def write_files(rows: Iterable[dict]) -> Iterator[dict]:
        fs = TaskFileSystem(root)
        for key, frames in groupby(rows, itemgetter(*_FILE_COLUMNS)):
            source_type, source_id, output_name, fps = key
            manifest_entry = dict(zip(_FILE_COLUMNS, key), frames=0, boxes=0)
            images = draw_labels(frames, manifest_entry)
            if source_type == "image":
                chunks = [encoders.image(next(images), output_name)]
            else:
                chunks = encoders.video(images, fps)
            path = f"{source_type}s/{source_id.rpartition('.')[2]}/{shorten_file_name(output_name)}"
            manifest_entry["size_bytes"] = fs.write(path, chunks)
            yield {**manifest_entry, "file_path": f"{root}/{path}"}

    return write_files
