"""Image and video decoding. Formats are detected from the file content, not the file name.

PNG, uncompressed BMP and uncompressed AVI require only NumPy. Other formats fall back to
user-supplied decoders.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np


class Video(NamedTuple):
    """A video's frame rate, frames and declared frame count; 0 means unknown."""

    fps: float
    pictures: Iterable[np.ndarray]
    announced: int = 0


class DecodeError(ValueError):
    """Raised when no decoder can read a file. The message is that of the last decoder error."""


# A decoder returns None or raises ValueError for content it cannot read. An OSError fails the task
# instead, so storage failures are retried and never mistaken for the end of a video. Videos are
# passed as seekable files because they may not fit in memory.
ImageDecoder = Callable[[bytes], np.ndarray | None]
VideoDecoder = Callable[[BinaryIO], Video | None]

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Pixels already decoded by the JVM are prefixed with the header line "<signature> <height> <width>".
DECODED_SIGNATURE = b"sightlake-pixels"

# Samples per pixel and BGR channel indices for each PNG colour type.
_GREY, _RGB = [0, 0, 0], [2, 1, 0]
_PNG_LAYOUTS = {0: (1, _GREY), 2: (3, _RGB), 3: (1, _RGB), 4: (2, _GREY), 6: (4, _RGB)}
_PNG_INDEXED = 3
# Start row, start column, row step and column step of each Adam7 interlace pass.
_INTERLACE_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
# Compression codes of bitmaps with explicit RGB masks, and the default masks for other bitmaps.
_BITFIELD_COMPRESSIONS = (3, 6)
_DEFAULT_CHANNEL_MASKS = {
    16: (0x7C00, 0x03E0, 0x001F),
    32: (0xFF0000, 0x00FF00, 0x0000FF),
}
# A frame's pixels must fit in a single binary value, which is limited to 2 GB.
_MAX_PIXELS = 2**31 // 3
_CORRUPT_DATA_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    struct.error,
    zlib.error,
)


@dataclass(frozen=True)
class Decoders:
    """Built-in decoders with optional user-supplied fallbacks.

    If ``built_in`` is False, all files go to the user's decoders, which is faster if they are native.
    """

    other_images: ImageDecoder | None = None
    other_videos: VideoDecoder | None = None
    built_in: bool = True

    def image(self, content: bytes) -> np.ndarray:
        """Decode an image file, raising ``DecodeError`` if it is unreadable."""
        return self._decoded(
            _read_image, self.other_images, lambda decode: decode(content)
        )

    def video(self, file: BinaryIO) -> Video:
        """Decode a video up to its first corrupt frame, raising ``DecodeError`` if it is unreadable."""

        def rewind_and_decode(decode: VideoDecoder) -> Video | None:
            file.seek(0)
            return decode(file)

        video = Video(*self._decoded(_read_avi, self.other_videos, rewind_and_decode))
        return video._replace(pictures=_iter_until_corrupt(video.pictures))

    def _decoded(
        self,
        built_in_decoder: Callable,
        custom_decoder: Callable | None,
        run_decoder: Callable,
    ):
        error_message = "No decoder knows the format"
        for decode in filter(
            None, (built_in_decoder if self.built_in else None, custom_decoder)
        ):
            try:
                if (decoded := run_decoder(decode)) is not None:
                    return decoded
            except _CORRUPT_DATA_ERRORS as error:
                error_message = str(error)
        raise DecodeError(error_message)


def _iter_until_corrupt(frames: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    with suppress(*_CORRUPT_DATA_ERRORS):
        yield from frames


def _read_image(content: bytes) -> np.ndarray:
    if content.startswith(DECODED_SIGNATURE):
        header, _, pixels = content.partition(b"\n")
        image = np.frombuffer(pixels, np.uint8).reshape(
            *map(int, header.split()[1:]), -1
        )
        return image[:, :, _GREY] if image.shape[2] == 1 else image[:, :, :3]
    return (
        _read_png(content) if content.startswith(PNG_SIGNATURE) else _read_bmp(content)
    )


def _read_png(content: bytes) -> np.ndarray:
    chunks: dict[bytes, list[bytes]] = {}
    start = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("Damaged PNG chunk")
        chunks.setdefault(chunk_type, []).append(content[start + 8 : end])
        start = end + 4

    width, height, depth, color_type, interlaced = struct.unpack(
        ">IIBBxxB", chunks[b"IHDR"][0]
    )
    if depth not in (1, 2, 4, 8, 16) or not width * height:
        raise ValueError("Impossible PNG header")
    if width * height > _MAX_PIXELS:
        raise ValueError(f"{width} by {height} pixels are too many for one Spark value")
    channels, channel_order = _PNG_LAYOUTS[color_type]
    max_bytes = height * (2 * width * channels + 8)
    data = io.BytesIO(
        zlib.decompressobj().decompress(b"".join(chunks[b"IDAT"]), max_bytes)
    )
    samples = np.empty((height, width, channels), np.uint8)
    for top, left, row_step, column_step in (
        _INTERLACE_PASSES if interlaced else [(0, 0, 1, 1)]
    ):
        if (target := samples[top::row_step, left::column_step]).size:
            target[:] = _read_png_pass(data, *target.shape, depth)

    if color_type == _PNG_INDEXED:
        samples = np.frombuffer(chunks[b"PLTE"][0], np.uint8).reshape(-1, 3)[
            samples[:, :, 0]
        ]
    elif depth < 8:
        samples *= 255 // (2**depth - 1)
    return samples[:, :, channel_order]


def _read_png_pass(
    data: io.BytesIO, rows: int, columns: int, channels: int, depth: int
) -> np.ndarray:
    """Decode the next pass to one byte per sample, keeping the high byte of 16-bit samples."""
    stride = 1 + -(-columns * channels * depth // 8)
    scanlines = np.frombuffer(data.read(rows * stride), np.uint8).reshape(rows, stride)
    deltas = scanlines[:, 1:].reshape(rows, -1, max(1, channels * depth // 8))
    packed = _unfilter_scanlines(scanlines[:, 0], deltas)
    if depth >= 8:
        return packed[:, :, :: depth // 8]
    return _unpack_samples(packed[:, :, 0], depth)[:, :columns, None]


def _unfilter_scanlines(filters: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters: None, Sub, Up, Average and Paeth."""
    if filters.max() <= 2:
        rows = deltas.copy()
        rows[filters == 1] = rows[filters == 1].cumsum(axis=1, dtype=np.uint8)
        for row in np.flatnonzero(filters[1:] == 2).tolist():
            rows[row + 1] += rows[row]
        return rows

    # A pixel depends on its left and upper neighbours, so vectorise over each anti-diagonal.
    height, width, bytes_per_pixel = deltas.shape
    padded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        neighbors = np.stack([padded[y + 1, x], padded[y, x + 1], padded[y, x]])
        left, up, upper_left = neighbors
        paeth = np.choose(
            np.abs(left + up - upper_left - neighbors).argmin(axis=0), neighbors
        )
        prediction = np.choose(
            filters[y, None], [np.zeros_like(up), left, up, (left + up) // 2, paeth]
        )
        padded[y + 1, x + 1] = (deltas[y, x] + prediction) & 255
    return padded[1:, 1:].astype(np.uint8)


def _read_bmp(content: bytes) -> np.ndarray:
    signature, pixel_offset = struct.unpack_from("<2s8xI", content)
    if signature != b"BM":
        raise ValueError("Not a BMP file")
    return _bitmap_reader(content[14:pixel_offset])(content[pixel_offset:])


def _bitmap_reader(header: bytes) -> Callable[[bytes], np.ndarray]:
    """Build a reader for the padded rows described by a Windows bitmap header in a BMP or AVI."""
    width, height, bits = struct.unpack_from("<4xii2xH", header)
    if width <= 0 or height == 0:
        raise ValueError("Impossible bitmap header")
    decode_colors = _bitmap_color_decoder(header)
    rows = abs(height)
    stride = -(-width * bits // 32) * 4

    def read(data: bytes) -> np.ndarray:
        image = decode_colors(
            np.frombuffer(data, np.uint8, rows * stride).reshape(rows, stride)
        )[:, :width]
        return image[::-1] if height > 0 else image

    return read


def _bitmap_color_decoder(header: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that converts palette, 24-bit or bit-field scanlines to BGR pixels."""
    header_size, bits, compression = struct.unpack_from("<I10xHI", header)
    if bits in (1, 4, 8) and not compression:
        palette = np.frombuffer(
            header[header_size:].ljust(1024, b"\0"), np.uint8, 1024
        ).reshape(256, 4)
        return lambda rows: palette[_unpack_samples(rows, bits), :3]
    if bits == 24 and not compression:
        return lambda rows: rows[:, : rows.shape[1] // 3 * 3].reshape(len(rows), -1, 3)
    if bits not in _DEFAULT_CHANNEL_MASKS or compression not in (
        0,
        *_BITFIELD_COMPRESSIONS,
    ):
        raise ValueError("Not an uncompressed bitmap")
    masks = np.array(
        struct.unpack_from("<3I", header, 40)
        if compression
        else _DEFAULT_CHANNEL_MASKS[bits]
    )[::-1]
    scales = 255 / np.maximum(masks, 1)
    return lambda rows: np.rint(
        (rows.view(f"<u{bits // 8}")[:, :, None] & masks) * scales
    ).astype(np.uint8)


def _unpack_samples(rows: np.ndarray, depth: int) -> np.ndarray:
    """Unpack rows of bytes into samples of ``depth`` bits (at most 8)."""
    return (
        rows[:, :, None] >> np.arange(8 - depth, -1, -depth) & 2**depth - 1
    ).reshape(len(rows), -1)


def _read_avi(file: BinaryIO) -> Video:
    if struct.unpack("4s4x4s", file.read(12)) != (b"RIFF", b"AVI "):
        raise ValueError("Not an AVI file")
    chunks = _iter_riff_chunks(file)
    streams = []
    for chunk_id, body in chunks:
        if chunk_id == b"strh":
            streams.append(struct.unpack_from("<4s16xII4xI", body))
        elif chunk_id == b"strf" and streams[-1][0] == b"vids":
            _, scale, rate, frame_count = streams[-1]
            frame_chunk_ids = [
                b"%02dd%c" % (len(streams) - 1, suffix) for suffix in b"bc"
            ]
            frames = (data for fourcc, data in chunks if fourcc in frame_chunk_ids)
            return Video(
                rate / scale if scale else 0.0,
                map(_bitmap_reader(body), frames),
                frame_count,
            )
    raise ValueError("No video stream")


def _iter_riff_chunks(file: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield leaf chunks in file order, descending into lists regardless of their declared size."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while len(header := file.read(8)) == 8:
        chunk_id, length = struct.unpack("<4sI", header)
        if chunk_id in (b"RIFF", b"LIST"):
            file.read(4)
        else:
            yield chunk_id, file.read(min(length, file_size))
            file.read(length % 2)
