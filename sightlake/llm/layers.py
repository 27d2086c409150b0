"""Single-step text decoding, with offset mapping from decoded text back to its encoded source.

Invalid UTF-8 bytes are stored as lone surrogates, so compressed data can be treated as a text layer.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import unquote_plus

import numpy as np
import zstandard

from sightlake.llm.ragged import Span

# One percent-encoded UTF-8 character or byte, or a form-encoded space next to an encoded ":" or "=".
_URL_ESCAPE = re.compile(
    r"%(?:[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|[0-9A-Fa-f]{2})"
    r"|\+(?:(?=%3[ADad])|(?<=%3[ADad]\+))"
)
# Backslash escapes, HTML character references, full-width ASCII and zero-width characters.
_UNICODE_ESCAPE = re.compile(
    r"""\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|u\{[0-9A-Fa-f]{1,5}\}|[\\/"'])"""
    r"|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    r"|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
)
_ESCAPE_MARKER = re.compile(r"[%\\&\uff01-\uff5e\u200b-\u200d\u2060\ufeff]")
# Standard or URL-safe Base64 long enough to hold the shortest secret, and its line-wrapped form.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED_BASE64 = re.compile(r"(?:[A-Za-z0-9+/_-]{60,76}\r?\n)+[A-Za-z0-9+/_-]+={0,2}")
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "=\r\n")
# ASCII encoded as UTF-16 in either byte order, long enough to hold the shortest secret.
_UTF16 = re.compile(r"(?:[\t-~]\x00){11,}+[\t-~]?")
# Maps each compression format to its magic bytes and a single-member decompressor factory.
_COMPRESSIONS = {
    "gzip": (b"\x1f\x8b", partial(zlib.decompressobj, 31)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": (b"BZh", bz2.BZ2Decompressor),
    "xz": (b"\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=2**28)),
}
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


@dataclass(frozen=True, eq=False)
class Layer:
    """Text decoded from part of ``parent``; ``to_parent`` maps its spans to parent offsets."""

    text: str
    encoding: str | None = None
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to the corresponding span of the original text."""
        for layer in self._outwards():
            start, end = layer.to_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return this layer's chain of encodings, outermost first."""
        return [layer.encoding for layer in self._outwards()][::-1]

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent


def inner_layers(layer: Layer, max_chars: int) -> Iterator[Layer]:
    """Yield the layers from one decoding step. Decompression stops after exceeding ``max_chars``."""
    if _ESCAPE_MARKER.search(layer.text):
        for line in re.finditer(r".+", layer.text):
            yield from _unescape_line(
                layer, line, "url", _URL_ESCAPE, _decode_url_escape
            )
            yield from _unescape_line(
                layer, line, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
            )
    wrapped_end = 0
    for match in _BASE64.finditer(layer.text):
        yield from (
            _decode_base64(layer, aligned) for aligned in _find_base64_alignments(match)
        )
        if match.start() >= wrapped_end and (
            wrapped := _WRAPPED_BASE64.match(layer.text, match.start())
        ):
            wrapped_end = wrapped.end()
            yield _decode_base64(layer, wrapped)
    if "\x00" in layer.text:
        yield from (
            _decode_utf16(layer, match) for match in _UTF16.finditer(layer.text)
        )
    if layer.parent is not None:
        yield from _decompress_layer(layer, max_chars)


def _unescape_line(
    layer: Layer,
    line: re.Match,
    encoding: str,
    escape: re.Pattern,
    decode: Callable[[str], str],
) -> Iterator[Layer]:
    """Unescape a whole line as one layer, so decoded characters keep their surrounding context."""
    encoded = line[0]
    parts = []
    cursor = 0
    decoded_length = 0
    # One (decoded start, decoded end, encoded start, encoded end) tuple per escape sequence.
    edits = [(0, 0, 0, 0)]
    for match in escape.finditer(encoded):
        literal = encoded[cursor : match.start()]
        decoded = decode(match[0])
        parts += [literal, decoded]
        decoded_length += len(literal) + len(decoded)
        edits.append((decoded_length - len(decoded), decoded_length, *match.span()))
        cursor = match.end()

    def map_offset(position: int) -> Span:
        _, decoded_end, start, end = edits[
            bisect_right(edits, position, key=lambda edit: edit[0]) - 1
        ]
        if position >= decoded_end:
            start = end + position - decoded_end
            end = end + position - decoded_end + 1
        return line.start() + start, line.start() + end

    if parts and (text := "".join(parts) + encoded[cursor:]):
        yield Layer(
            text,
            encoding,
            layer,
            lambda start, end: (map_offset(start)[0], map_offset(end - 1)[1]),
        )


def _decode_url_escape(escape: str) -> str:
    return unquote_plus(escape, errors="surrogateescape")


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] != "\\":
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if len(escape) == 2:
        return escape[1]
    character = chr(int(escape[2:].strip("{}"), 16))
    return "\ufffd" if unicodedata.category(character) == "Cs" else character


def _find_base64_alignments(match: re.Match) -> Iterator[re.Match]:
    """Return the match, plus suffixes after a separator that shifts Base64 alignment, as in a URL."""
    starts = {0: 0}
    for separator in re.finditer("[/_-]", match[0]):
        starts.setdefault(separator.end() % 4, separator.end())
    return filter(
        None,
        (
            _BASE64.match(match.string, match.start() + start)
            for start in starts.values()
        ),
    )


def _decode_base64(layer: Layer, match: re.Match) -> Layer:
    digits = match[0].translate(_TO_STANDARD_BASE64)
    text = _decode_utf8(
        binascii.a2b_base64(digits[: len(digits) - (len(digits) % 4 == 1)] + "==")
    )
    return Layer(text, "base64", layer, _Base64SpanMapper(match, text))


@dataclass(frozen=True)
class _Base64SpanMapper:
    """Maps decoded character offsets to byte offsets, then to offsets in the Base64 source."""

    run: re.Match
    text: str

    def __call__(self, start: int, end: int) -> Span:
        source_start, source_end = self.run.span()
        if start > 0:
            source_start = self._digit_places[4 * self._byte_ends[start - 1] // 3]
        if end < len(self.text):
            source_end = self._digit_places[(4 * self._byte_ends[end - 1] - 1) // 3] + 1
        return int(source_start), int(source_end)

    @cached_property
    def _byte_ends(self) -> np.ndarray:
        # Each undecodable byte is replaced by a single "?", which preserves byte offsets.
        data = np.frombuffer(self.text.encode(errors="replace"), np.uint8)
        return np.flatnonzero(data & 0xC0 != 0x80)[1:]

    @cached_property
    def _digit_places(self) -> np.ndarray:
        return self.run.start() + np.flatnonzero(
            np.frombuffer(self.run[0].encode(), np.uint8) > ord(" ")
        )


def _decode_utf16(layer: Layer, match: re.Match) -> Layer:
    def to_parent(start: int, end: int) -> Span:
        return match.start() + 2 * start, min(match.start() + 2 * end, match.end())

    return Layer(match[0][::2], "utf-16", layer, to_parent)


def _decompress_layer(layer: Layer, max_chars: int) -> Iterator[Layer]:
    # A UTF-8 character is at most four bytes.
    encoding, content = _decompress_bytes(
        layer.text.encode(errors="surrogateescape"), 4 * (max_chars + 1)
    )
    if content:
        yield Layer(
            _decode_utf8(content),
            encoding,
            layer,
            lambda start, end: (0, len(layer.text)),
        )


def _decompress_bytes(data: bytes, max_bytes: int) -> tuple[str | None, bytes]:
    """Return the detected compression format, if any, and up to ``max_bytes`` of decompressed data."""
    for encoding, (magic, decompressor_factory) in _COMPRESSIONS.items():
        if data.startswith(magic):
            return encoding, b"".join(
                _decompress_members(data, decompressor_factory, max_bytes)
            )
    if data.startswith(_ZSTD_MAGIC):
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        with suppress(zstandard.ZstdError):
            return "zstd", reader.read(max_bytes)
    return None, b""


def _decompress_members(
    data: bytes, decompressor_factory: Callable, max_bytes: int
) -> Iterator[bytes]:
    """Decompress concatenated streams, stopping at the first corrupt one."""
    with suppress(zlib.error, OSError, lzma.LZMAError):
        while data and max_bytes > 0:
            decompressor = decompressor_factory()
            yield (content := decompressor.decompress(data, max_bytes))
            data, max_bytes = decompressor.unused_data, max_bytes - len(content)


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="surrogateescape")
