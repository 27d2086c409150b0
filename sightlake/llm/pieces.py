"""Pre-tokenization at boundaries byte-level BPE never merges across, so each distinct piece is encoded once.

A piece is one or more complete ``SPLIT_PATTERN`` matches, and splits the same in isolation as in context.
"""

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The pre-tokenization pattern that byte-level BPE vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(filename: str) -> str:
    """Return a vocabulary file's path, resolved against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def dictionary_encode_pieces(
    columns: Iterable[pa.Array],
) -> tuple[pa.Array, list[pa.ListArray]]:
    """Return a dictionary of the distinct pieces in the columns, and each text as indices into it."""
    pieces, column_offsets = zip(*map(_split_into_pieces, columns))
    encoded = pa.chunked_array(pieces).dictionary_encode()
    chunk_indices = (chunk.indices for chunk in encoded.chunks if len(chunk))
    texts = [
        pa.ListArray.from_arrays(
            offsets, next(chunk_indices) if offsets[-1] else pa.array([], pa.int32())
        )
        for offsets in column_offsets
    ]
    return (
        encoded.chunks[-1].dictionary if len(encoded) else pa.array([], pa.string())
    ), texts


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all pieces and the index of each text's first piece."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = data_buffer.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]

    data = np.frombuffer(content, np.uint8)
    is_letter = (data | 0x20) - ord("a") < 26
    is_non_space = data > ord(" ")
    for lead_byte in _WHITESPACE_LEAD_BYTES:
        is_non_space &= data != lead_byte
    # Mask each text's first byte so it cannot trigger a split at the previous text's trailing space.
    is_non_space[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    # Split between an ASCII letter and a following ASCII non-letter, and before a word's leading space.
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, [None, pa.py_buffer(boundaries), content]
    )
    return pieces, np.searchsorted(boundaries, offsets).astype(np.int32)
