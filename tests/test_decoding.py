"""Tests for the built-in decoders, using generated media files."""

import struct
import zlib
from contextlib import suppress
from io import BytesIO

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sightlake.vision.decoding import Decoders, DecodeError
from tests.support import media

NOISE_IMAGE = np.random.default_rng(0).integers(0, 256, (7, 5, 3), np.uint8)
PNG_FORMATS = [
    (0, 1),
    (0, 4),
    (0, 8),
    (0, 16),
    (2, 8),
    (2, 16),
    (3, 2),
    (3, 8),
    (4, 8),
    (6, 8),
]


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("filters", [(2, 1, 0, 2, 2), (4, 3, 2, 1, 0)])
@pytest.mark.parametrize(("color_type", "depth"), PNG_FORMATS)
def test_decodes_png(color_type, depth, filters, interlaced):
    rng = np.random.default_rng(depth)
    samples = rng.integers(0, 2**depth, (11, 13, {2: 3, 4: 2, 6: 4}.get(color_type, 1)))
    palette = rng.integers(0, 256, (2**depth, 3), np.uint8) if color_type == 3 else None
    levels = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
    if color_type == 3:
        levels = palette[samples[:, :, 0]]
    rgb = (
        levels[:, :, :3] if levels.shape[2] >= 3 else levels[:, :, :1].repeat(3, axis=2)
    )

    content = media.png_from_samples(
        samples, color_type, depth, filters, palette, interlaced
    )
    assert Decoders().image(content).tolist() == rgb[:, :, ::-1].tolist()


@pytest.mark.parametrize("top_down", [False, True])
def test_decodes_bmp(top_down):
    assert (
        Decoders().image(media.bmp(NOISE_IMAGE, top_down)).tolist()
        == NOISE_IMAGE.tolist()
    )


@pytest.mark.parametrize(
    "kind", ["BYTE_GRAY", "BYTE_INDEXED", "BYTE_BINARY", "USHORT_565_RGB", "INT_RGB"]
)
def test_decodes_bmp_written_by_jvm(spark, tmp_path, kind):
    image_cls = spark._jvm.java.awt.image.BufferedImage
    image_io = spark._jvm.javax.imageio.ImageIO
    levels = [[0, 255, 255], [255, 0, 0]] if kind.endswith(("GRAY", "BINARY")) else None
    colors = (
        np.repeat(levels, 3).reshape(2, 3, 3)
        if levels
        else 255 * np.uint8([np.eye(3), 1 - np.eye(3)])
    )
    image = image_cls(3, 2, getattr(image_cls, f"TYPE_{kind}"))
    for y, x in np.ndindex(2, 3):
        image.setRGB(
            x, y, int.from_bytes([*colors[y, x].tolist(), 255], "little", signed=True)
        )
    assert image_io.write(image, "bmp", spark._jvm.java.io.File(f"{tmp_path}/a.bmp"))
    assert (
        Decoders().image((tmp_path / "a.bmp").read_bytes()).tolist() == colors.tolist()
    )


def test_decodes_bmp_with_alpha_in_bit_fields(spark, tmp_path):
    masks = (0xFF, 0xFF00, 0xFF0000, 0xFF000000)
    header = struct.pack(
        "<IiiHHII16x4I4s48x", 108, 5, -7, 1, 32, 3, 140, *masks, b"BGRs"
    )
    data = np.dstack([NOISE_IMAGE[:, :, ::-1], NOISE_IMAGE[:, :, 0]]).tobytes()
    (tmp_path / "a.bmp").write_bytes(
        content := b"BM" + struct.pack("<I4xI", 262, 122) + header + data
    )
    assert Decoders().image(content).tolist() == NOISE_IMAGE.tolist()
    jvm_image = spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.File(f"{tmp_path}/a.bmp")
    )
    assert (jvm_image.getRGB(1, 2) & 0xFFFFFF).to_bytes(3, "little") == NOISE_IMAGE[
        2, 1
    ].tobytes()


def test_oversized_image_error_reports_dimensions():
    header = b"IHDR" + struct.pack(">IIBB3x", 40_000, 40_000, 8, 2)
    content = media.png(NOISE_IMAGE)
    with pytest.raises(DecodeError, match="40000 by 40000 pixels are too many"):
        Decoders().image(
            content[:12] + header + zlib.crc32(header).to_bytes(4) + content[33:]
        )


@pytest.mark.parametrize("write", [media.png, media.bmp])
def test_truncated_image_raises_decode_error(write):
    content = write(NOISE_IMAGE)
    for end in range(len(content)):
        with pytest.raises(DecodeError):
            Decoders().image(content[:end])


def test_truncated_video_yields_complete_frames():
    source_frames = [NOISE_IMAGE + i for i in range(4)]
    content = media.encode_avi(source_frames, 30_000, 1001)
    frame_bytes = len(content) - len(media.encode_avi(source_frames[1:]))
    for missing_bytes in range(len(content)):
        fps, frames = 30_000 / 1001, []
        with suppress(DecodeError):
            fps, frames, _ = Decoders().video(
                BytesIO(content[: len(content) - missing_bytes])
            )
        num_complete = max(0, 4 + -missing_bytes // frame_bytes)
        assert fps == 30_000 / 1001 and np.array_equal(
            list(frames), source_frames[:num_complete]
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(
        [
            media.png(NOISE_IMAGE),
            media.bmp(NOISE_IMAGE),
            media.encode_avi([NOISE_IMAGE] * 2),
        ]
    ),
    st.data(),
)
def test_corrupt_input_raises_only_decode_error(content, data):
    # Simulate corruption by overwriting a few bytes at a random offset.
    offset = data.draw(st.integers(0, len(content)))
    random_bytes = data.draw(st.binary(max_size=4))
    corrupted = content[:offset] + random_bytes + content[offset + len(random_bytes) :]
    with suppress(DecodeError):
        Decoders().image(corrupted)
    with suppress(DecodeError):
        list(Decoders().video(BytesIO(corrupted)).pictures)


def test_falls_back_to_custom_decoder_and_handles_its_errors():
    def decode_then_fail(content):
        yield NOISE_IMAGE[: int(content)]
        raise ValueError("lost sync")

    decoders = Decoders(
        lambda content: next(decode_then_fail(content)),
        lambda file: (5, decode_then_fail(file.read())),
    )
    assert [
        len(decoders.image(content)) for content in (media.png(NOISE_IMAGE), b"2")
    ] == [7, 2]
    with pytest.raises(DecodeError, match="no number"):
        decoders.image(b"no number")
    assert len(list(decoders.video(BytesIO(b"2"))[1])) == 1


def test_video_io_error_is_not_treated_as_eof():
    class FailingStream(BytesIO):
        def read(self, size):
            if self.tell() > 400:
                raise ConnectionResetError
            return super().read(size)

    with pytest.raises(ConnectionResetError):
        list(Decoders().video(FailingStream(media.encode_avi([NOISE_IMAGE] * 9)))[1])
