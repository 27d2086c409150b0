"""Shared helpers for text sanitization, document join keys, batching and character classification."""

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

TEXT_KEY = ["text_id", "text_hash"]

LOWER, UPPER, DIGIT, SPACE, PAUSE, SYMBOL = CHARACTER_KINDS = range(6)
# Common sentence punctuation.
_PUNCTUATION_CHARS = ".,;:?'\"()-’“”«»¿、。，"


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def text_key() -> list[Column]:
    """Return the ``TEXT_KEY`` columns used to join results back to their documents.

    The key is never null and distinguishes different texts with the same id. It also differs for
    identical texts with different ids, so heavily duplicated text does not create a hot key.
    """
    text_id = coalesce(col("doc_id").cast("long"), lit(0))
    text_hash = xxhash64(col("doc_id").isNull(), sanitized_text())
    return [text_id.alias("text_id"), text_hash.alias("text_hash")]


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return ``TEXT_KEY`` with all original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*text_key(), struct("*").alias("row"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly ``target_bytes`` of ``text`` each, preserving row order."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def classify_code_points(points: np.ndarray) -> np.ndarray:
    """Map each code point to one of ``CHARACTER_KINDS``. Caseless letters count as lowercase."""
    return _KIND_BY_CODE_POINT.take(points, mode="clip")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return PAUSE if character in _PUNCTUATION_CHARS else SYMBOL


# The lookup table ends at U+20000, the first ideograph in plane 2. Higher code points are clipped to it.
_KIND_BY_CODE_POINT = np.array(
    [_classify_character(chr(point)) for point in range(0x20001)], dtype=np.uint8
)
