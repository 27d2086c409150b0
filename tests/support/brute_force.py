"""Pure-Python, per-pixel reference implementations of decoding, detection and drawing.

An image is a list of rows, each a list of (blue, green, red) tuples.
"""

import hashlib
import math
import struct
import zlib
from fractions import Fraction
from itertools import batched

from sightlake.functions.colors import PALETTE
from tests.support.media import png_predictor

_EXTENSIONS = {
    "images": "jpg jpeg png bmp webp".split(),
    "videos": "mp4 avi mov mkv webm".split(),
}


def filter_media_files(files):
    for file in files:
        folder, _, name = file["file_path"].partition("/")
        stem, _, extension = name.rpartition(".")
        if (
            stem
            and "/" not in name
            and extension.lower() in _EXTENSIONS.get(folder, [])
        ):
            size = len(file["content"])
            yield {
                **file,
                "source_type": folder[:-1],
                "source_id": name,
                "size_bytes": size,
            }


def _decode_bitmap(data, width, height):
    stride = 3 * width + width % 4
    if len(data) < stride * height:
        return None
    return [
        list(batched(data[y * stride :][: 3 * width], 3))
        for y in reversed(range(height))
    ]


def read_image(content):
    if content[:2] == b"BM" and len(content) > 54:
        return _decode_bitmap(content[54:], *struct.unpack_from("<ii", content, 18))
    if content[1:4] != b"PNG" or content[-8:-4] != b"IEND":
        return None
    width, _, _, color_type = struct.unpack_from(">IIBB", content, 16)
    compressed, offset = b"", 8
    while offset < len(content):
        length = int.from_bytes(content[offset : offset + 4])
        compressed += (
            content[offset + 8 :][:length]
            if content[offset + 4 : offset + 8] == b"IDAT"
            else b""
        )
        offset += length + 12
    channels = {0: 1, 2: 3, 6: 4}[color_type]
    image = []
    prev_line = [0] * (channels + width * channels)
    for filter_type, *deltas in batched(
        zlib.decompress(compressed), 1 + width * channels
    ):
        line = [0] * channels
        for offset, delta in enumerate(deltas):
            line.append(
                (
                    delta
                    + png_predictor(
                        filter_type,
                        line[offset],
                        prev_line[offset + channels],
                        prev_line[offset],
                    )
                )
                % 256
            )
        image.append(
            [(pixel * 3)[2::-1] for pixel in batched(line[channels:], channels)]
        )
        prev_line = line
    return image


def read_media_file(file):
    """Return the frame rate and all decoded frames for a media file record."""
    content = file["content"]
    if file["source_type"] == "image":
        return 0.0, list(filter(None, [read_image(content)]))
    if content[8:12] != b"AVI " or b"movi" not in content:
        return 0.0, []
    scale, rate = struct.unpack_from("<II", content, content.index(b"strh") + 28)
    width, height = struct.unpack_from("<ii", content, content.index(b"strf") + 12)
    chunk_size = 8 + (3 * width + width % 4) * height
    chunks = (
        content[offset : offset + chunk_size]
        for offset in range(content.index(b"movi") + 4, len(content), chunk_size)
    )
    frames = [
        _decode_bitmap(chunk[8:], width, height)
        for chunk in chunks
        if chunk[:4] == b"00db"
    ]
    return rate / scale if rate and scale else 30.0, list(filter(None, frames))


def decode_camera_frame(frame):
    width = frame["frame_width"]
    height = frame["frame_height"]
    pixels = frame["pixels"]
    if width > 0 and height > 0 and len(pixels or b"") == 3 * width * height:
        return list(batched(batched(pixels, 3), width))
    return None


def digest(image):
    return hashlib.sha256(
        bytes(v for row in image for pixel in row for v in pixel)
    ).hexdigest()


def find_boxes(image, classes):
    coords_by_color = {}
    for y, row in enumerate(image):
        for x, pixel in enumerate(row):
            coords_by_color.setdefault(pixel, []).append((x, y))
    boxes = []
    for class_row in classes:
        if coords := coords_by_color.get(
            (class_row["key_b"], class_row["key_g"], class_row["key_r"])
        ):
            (x1, x2), (y1, y2) = ((min(axis), max(axis) + 1) for axis in zip(*coords))
            confidence = len(coords) / ((x2 - x1) * (y2 - y1))
            boxes.append(
                dict(class_row, confidence=confidence, x1=x1, y1=y1, x2=x2, y2=y2)
            )
    boxes.sort(key=lambda box: (-box["confidence"], box["class_id"]))
    return [
        dict(box, local_object_id=n)
        for n, box in enumerate(boxes)
        if box["confidence"] >= 0.35
    ]


def corners_fit_int32(box):
    return all(abs(box[corner]) < 2**31 for corner in ("x1", "y1", "x2", "y2"))


def _pixel_ranges(image, box):
    columns = [
        x for x in range(len(image[0])) if round(box["x1"]) <= x < round(box["x2"])
    ]
    return columns, [
        y for y in range(len(image)) if round(box["y1"]) <= y < round(box["y2"])
    ]


def measure_dominant_color(image, box):
    columns, rows = _pixel_ranges(image, box)
    pixels = [image[y][x] for y in rows for x in columns]
    blue, green, red = [round(Fraction(sum(c), len(c))) for c in zip(*pixels)] or [
        0,
        0,
        0,
    ]
    color_name = min(
        PALETTE, key=lambda name: math.dist(PALETTE[name], (red, green, blue))
    )
    return {
        "pixel_count": len(pixels),
        "dom_r": red,
        "dom_g": green,
        "dom_b": blue,
        "dominant_color_name": color_name if pixels else "unknown",
    }


def draw_boxes(image, boxes):
    annotated = [list(row) for row in image]
    for box in boxes:
        columns, rows = _pixel_ranges(image, box)
        for y in rows:
            for x in (
                columns if y in rows[:2] + rows[-2:] else columns[:2] + columns[-2:]
            ):
                annotated[y][x] = (0, 255, 0)
    return annotated


def build_record(frame, box, ingestion_date):
    """Build the expected stored record for a box that ``find_boxes`` detected in a frame."""
    image, fps = frame["picture"], frame["fps"]
    id_parts = (
        frame["source_id"],
        frame["frame_number"],
        box["local_object_id"],
        box["class_id"],
    )
    seconds = round(frame["frame_number"] / fps, 4) if fps > 0 else 0.0
    window_start = int(seconds // 10 * 10) if abs(seconds) < 2**31 - 8 else 0
    row = {**frame, **box, **measure_dominant_color(image, box)}
    for axis, dimension, frame_size in (
        ("x", "width", len(image[0])),
        ("y", "height", len(image)),
    ):
        low, high = box[f"{axis}1"], box[f"{axis}2"]
        row |= {
            f"{axis}_min": low,
            f"{axis}_max": high,
            dimension: high - low,
            f"frame_{dimension}": frame_size,
        }
        row[f"center_{axis}"] = (low + high) / 2
        row[f"center_{axis}_norm"] = round((low + high) / 2 / frame_size, 8)
        row[f"{axis}_third"] = 3 * (low + high) // (2 * frame_size)
    area = row["width"] * row["height"]
    region = ("top", "middle", "bottom")[row["y_third"]], ("left", "center", "right")[
        row["x_third"]
    ]
    return row | {
        "detection_id": hashlib.sha256(
            "|".join(map(str, id_parts)).encode()
        ).hexdigest()[:32],
        "confidence": round(box["confidence"], 6),
        "area_pixels": area,
        "bbox_area_ratio": round(area / (len(image) * len(image[0])), 8),
        "position_region": "-".join(region),
        "timestamp_sec": seconds,
        "fps": round(fps, 4),
        "ingestion_date": ingestion_date,
        "has_backpack": False,
        "has_cellphone": False,
        "nearby_objects_count": 0,
        "batch_window_start": window_start,
        "batch_window_end": window_start + 10,
    }
