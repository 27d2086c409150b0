"""Helpers for generating test images and encoding them as PNG, BMP and AVI files."""

import struct
import zlib

import numpy as np

CLASS_SCHEMA = "class_id long, class_name string, key_r int, key_g int, key_b int"
CLASSES = [
    {"class_id": 0, "class_name": "person", "key_r": 25, "key_g": 57, "key_b": 241},
    {"class_id": 1, "class_name": "backpack", "key_r": 203, "key_g": 255, "key_b": 59},
]
PERSON, BACKPACK = ((row["key_b"], row["key_g"], row["key_r"]) for row in CLASSES)

# Adam7 interlacing pass number for each pixel of an 8x8 PNG tile.
_ADAM7 = [
    "16462646",
    "7" * 8,
    "56" * 4,
    "7" * 8,
    "36463646",
    "7" * 8,
    "56" * 4,
    "7" * 8,
]


def make_scene(*objects, width=30, height=22):
    """Create a gray image with a filled rectangle for each (color, corners) pair."""
    image = np.full((height, width, 3), 90, np.uint8)
    for color, (left, top, right, bottom) in objects:
        image[top:bottom, left:right] = color
    return image


def make_walking_person_frames(num_frames):
    return [
        make_scene((PERSON, (step % 20, 4, step % 20 + 8, 18)))
        for step in range(num_frames)
    ]


def png_predictor(filter_type, left, up, upper_left):
    paeth = min(
        (left, up, upper_left),
        key=lambda neighbor: abs(left + up - upper_left - neighbor),
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def png_from_samples(
    samples, color_type, depth=8, filters=(0,), palette=None, interlaced=False
):
    height, width, channels = samples.shape
    bytes_per_pixel = max(1, channels * depth // 8)
    data = bytearray()
    for pass_id in "1234567" if interlaced else [None]:
        prev_line = []
        for y in range(height):
            columns = [
                x for x in range(width) if pass_id in (None, _ADAM7[y % 8][x % 8])
            ]
            bits = "".join(f"{sample:0{depth}b}" for sample in samples[y, columns].flat)
            line = [
                int(bits[offset : offset + 8].ljust(8, "0"), 2)
                for offset in range(0, len(bits), 8)
            ]
            if line:
                filter_type, prev_line = filters[y % len(filters)], prev_line or [
                    0
                ] * len(line)
                neighborhoods = zip(
                    line,
                    [0] * bytes_per_pixel + line,
                    prev_line,
                    [0] * bytes_per_pixel + prev_line,
                )
                data += bytes(
                    [
                        filter_type,
                        *(
                            (v - png_predictor(filter_type, *n)) % 256
                            for v, *n in neighborhoods
                        ),
                    ]
                )
                prev_line = line
    compressed = zlib.compress(data)
    chunks = [
        b"IHDR"
        + struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, interlaced),
        *([] if palette is None else [b"PLTE" + palette.tobytes()]),
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    encoded_chunks = (
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)


def png(picture):
    return png_from_samples(picture[:, :, ::-1], 2, filters=range(5))


def _encode_bitmap(picture, top_down=False):
    height, width = picture.shape[:2]
    header = struct.pack("<IiiHH24x", 40, width, -height if top_down else height, 1, 24)
    scanlines = picture if top_down else picture[::-1]
    return header, b"".join(line.tobytes() + bytes(width % 4) for line in scanlines)


def bmp(picture, top_down=False):
    header, data = _encode_bitmap(picture, top_down)
    return b"BM" + struct.pack("<I4xI", 54 + len(data), 54) + header + data


def encode_avi(frames, rate=25, scale=1):
    def encode_chunk(fourcc, body):
        return fourcc + struct.pack("<I", len(body)) + body + bytes(len(body) % 2)

    stream = encode_chunk(
        b"strh", struct.pack("<8s12xII4xI20x", b"vidsDIB ", scale, rate, len(frames))
    )
    stream += encode_chunk(b"strf", _encode_bitmap(frames[0])[0])
    header = encode_chunk(
        b"LIST",
        b"hdrl"
        + encode_chunk(b"avih", bytes(56))
        + encode_chunk(b"LIST", b"strl" + stream),
    )
    frame_chunks = b"".join(
        encode_chunk(b"00db", _encode_bitmap(frame)[1]) for frame in frames
    )
    return encode_chunk(
        b"RIFF",
        b"AVI "
        + header
        + encode_chunk(b"JUNK", b"odd")
        + encode_chunk(b"LIST", b"movi" + frame_chunks),
    )


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def make_camera_frame(frame_id, frame_number, picture, **changes):
    height, width = picture.shape[:2]
    return {
        "frame_id": frame_id,
        "camera_index": 0,
        "frame_number": frame_number,
        "fps": 10.0,
        "frame_width": width,
        "frame_height": height,
        "pixels": picture.tobytes(),
        **changes,
    }
