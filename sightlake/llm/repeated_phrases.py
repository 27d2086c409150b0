"""Exact removal of repeated passages using sharded Aho-Corasick automata.

Each sliding window of words has an anchor, the minimum hash of its n-grams, so identical windows
have the same anchor. Texts are split into segments (runs of windows that share an anchor), and the
automata are sharded by anchor. Rather than scanning every document against every shard, each
segment is routed to the only shard that can match it. Identical segments are shuffled once, and
segments with a unique anchor are filtered out beforehand. Each shard verifies its repeated passages
word by word, compiles them into an automaton, and scans its segments.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, struct

from sightlake.llm.ragged import Span, merge_spans
from sightlake.llm.texts import TEXT_KEY, select_id_and_text, slice_batches, text_key
from sightlake.runtime import Materializer, broadcast_if_small, scratch_tables, stored

_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENT_LOCATION_SCHEMA = "text_id long, text_hash long, copies long, first long, size long, anchor long, digest long"
_SEGMENT_SCHEMA = "anchor long, digest long, copies long, text binary"
_MATCH_SCHEMA = "anchor long, digest long, start long, stop long"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, stop: long>>, text string"
)
_SLICE_BYTES = 2 * 1024**2
_WINDOW_BATCH_SIZE = 2**15
# Target word count per automaton. An anchor whose distinct segments exceed it is treated as skewed.
_SHARD_WORDS = 2**15


class _Segment(NamedTuple):
    anchor: int
    digest: int
    copies: int
    words: list[bytes]


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open word spans)
    and ``text`` (the remaining words joined by spaces). Words are split on ASCII whitespace and
    compared without normalization. All occurrences are removed, including repeats within a single
    document. Null text is treated as empty, texts shorter than the window keep all their words, and
    there is no length limit. Each row is a separate document regardless of its id, so duplicate
    rows count as repeats of each other. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_id_and_text(docs).select(
        "doc_id", *text_key(), col("text").cast("binary").alias("text")
    )
    with scratch_tables(docs.sparkSession, "phrases") as keep:
        texts_with_counts = texts.select(
            *TEXT_KEY, lit(1).cast("long").alias("copies"), "text"
        )
        spans = _find_repeated_spans(
            texts_with_counts, window, max(1, window // 3), keep
        )
        spans_by_text = spans.groupBy(*TEXT_KEY).agg(
            collect_set(struct("start", "stop")).alias("spans")
        )
        spans_by_text = stored(spans_by_text, "repeated-spans")
    texts_with_spans = texts.join(spans_by_text, TEXT_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_words: int, keep: Materializer
) -> DataFrame:
    """Return ``TEXT_KEY``, ``start`` and ``stop`` for every repeated passage.

    Each input text counts as ``copies`` occurrences.
    """
    locations = keep(
        texts.mapInArrow(
            partial(_list_segments, window, anchor_words), _SEGMENT_LOCATION_SCHEMA
        )
    )
    anchor_counts = locations.groupBy("anchor").agg(F.sum("copies").alias("copies"))
    repeated_anchors = keep(anchor_counts.filter("copies > 1").select("anchor"))
    candidates = keep(locations.join(repeated_anchors, "anchor", "left_semi"))

    first_location = F.min(struct(*TEXT_KEY, "first", "size")).alias("place")
    distinct_segments = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), first_location
    )
    distinct_segments = keep(
        distinct_segments.select(*_SEGMENT_KEY, "copies", "place.*")
    )
    segment_refs = collect_list(struct(*_SEGMENT_KEY, "copies", "first", "size")).alias(
        "wanted"
    )
    source_texts = texts.join(
        distinct_segments.groupBy(*TEXT_KEY).agg(segment_refs), TEXT_KEY
    )
    segments = source_texts.select("text", "wanted").mapInArrow(
        _extract_segments, _SEGMENT_SCHEMA
    )

    anchor_sizes = distinct_segments.groupBy("anchor").agg(F.sum("size").alias("words"))
    skewed_anchors = anchor_sizes.filter(col("words") > _SHARD_WORDS).select("anchor")
    if anchor_words == window or (skewed_anchors := keep(skewed_anchors)).isEmpty():
        matches = _scan_segments(segments, window)
    else:
        matches = _scan_with_skew_handling(
            keep(segments), broadcast_if_small(skewed_anchors), window, keep
        )

    absolute_bounds = [
        (col("first") + col(bound)).alias(bound) for bound in ("start", "stop")
    ]
    return candidates.join(keep(matches), _SEGMENT_KEY).select(
        *TEXT_KEY, *absolute_bounds
    )


def _scan_with_skew_handling(
    segments: DataFrame, skewed_anchors: DataFrame, window: int, keep: Materializer
) -> DataFrame:
    """Scan segments, redistributing those with a skewed anchor (a very common phrase) across shards.

    Those segments are reprocessed as standalone texts, using each full window as its own anchor.
    """
    skewed_texts = segments.join(skewed_anchors, "anchor", "left_semi").toDF(
        *TEXT_KEY, "copies", "text"
    )
    skewed_matches = _find_repeated_spans(skewed_texts, window, window, keep).toDF(
        *_SEGMENT_KEY, "start", "stop"
    )
    return _scan_segments(
        segments.join(skewed_anchors, "anchor", "left_anti"), window
    ).unionByName(skewed_matches)


def _scan_segments(segments: DataFrame, window: int) -> DataFrame:
    """Return the spans in each segment that are matched by its shard's automaton."""

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            if matches := list(_find_shard_matches(shard, window)):
                yield pa.record_batch(
                    list(np.array(matches).T), [*_SEGMENT_KEY, "start", "stop"]
                )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(scan_shards, _MATCH_SCHEMA)
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[_Segment]]:
    """Group segments into shards without splitting an anchor. Input must be sorted by anchor."""
    chunks = slice_batches(batches, _SLICE_BYTES)
    rows = chain.from_iterable(zip(*map(_values, chunk.columns)) for chunk in chunks)
    shard, word_count = [], 0
    for _, anchor_rows in groupby(rows, lambda row: row[0]):
        for anchor, digest, copies, text in set(anchor_rows):
            shard.append(_Segment(anchor, digest, copies, text.split()))
            word_count += len(shard[-1].words)
        if word_count >= _SHARD_WORDS:
            yield shard
            shard, word_count = [], 0
    yield shard


def _find_shard_matches(
    shard: list[_Segment], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Build an automaton from the shard's repeated passages and find all their occurrences."""
    # Encode each word as one character to keep the automaton small and match only whole words.
    vocabulary = dict.fromkeys(chain.from_iterable(segment.words for segment in shard))
    word_to_char = {
        word: chr(code_point) for code_point, word in enumerate(vocabulary, 0x10000)
    }
    lines = ["".join(map(word_to_char.get, segment.words)) for segment in shard]

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    duplicate_lines = (
        line for line, segment in zip(lines, shard) if segment.copies > 1
    )
    for passage in {*duplicate_lines, *_find_repeated_passages(lines, window)}:
        automaton.add_word(passage)
    if not len(automaton):
        return
    automaton.make_automaton()
    for line, segment in zip(lines, shard):
        match_spans = (
            (end_idx + 1 - length, end_idx + 1)
            for end_idx, length in automaton.iter(line)
        )
        for start, stop in merge_spans(match_spans):
            yield segment.anchor, segment.digest, start, stop


def _find_repeated_passages(lines: list[str], window: int) -> Iterator[str]:
    """Yield each maximal run of windows that repeats an earlier run in the same order."""
    first_seen: dict[str, int] = {}
    line_offset = 0
    for line in lines:
        lags = [
            line_offset
            + i
            - first_seen.setdefault(line[i : i + window], line_offset + i)
            for i in range(len(line) - window + 1)
        ]
        start = 0
        for lag, run in groupby(lags):
            stop = start + len(list(run))
            if lag:
                yield line[start : stop + window - 1]
            start = stop
        line_offset += len(line) + 1


def _list_segments(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(anchor_words)],
        np.uint64,
    )
    for chunk in slice_batches(batches, _SLICE_BYTES):
        segments_per_text = [
            _segment_text(text.split(), window, weights)
            for text in _values(chunk["text"])
        ]
        row_indices = np.repeat(
            np.arange(len(chunk)), [segments.shape[1] for segments in segments_per_text]
        )
        source_rows = chunk.select([*TEXT_KEY, "copies"]).take(row_indices)
        column_names = [*source_rows.column_names, "first", "size", *_SEGMENT_KEY]
        yield pa.record_batch(
            [*source_rows.columns, *np.concatenate(segments_per_text, axis=1)],
            column_names,
        )


def _segment_text(words: list[bytes], window: int, weights: np.ndarray) -> np.ndarray:
    """Return a 4 x n array with each segment's start offset, word count, anchor and digest."""
    if len(words) < window:
        return np.empty((4, 0), dtype=np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    ngram_hashes = np.correlate(word_hashes, weights)
    windows = sliding_window_view(ngram_hashes, window - len(weights) + 1)
    window_batches = np.split(
        windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
    )
    min_offsets = np.concatenate([batch.argmin(axis=1) for batch in window_batches])
    # Start a new segment whenever the anchor position changes. No segment then has two identical
    # windows, even in periodic text, so a segment with a unique anchor cannot contain a repeat.
    anchor_positions = min_offsets + np.arange(len(min_offsets))
    starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    stops = np.append(starts[1:], len(min_offsets)) + window - 1
    hash_buffer = memoryview(word_hashes)
    digests = [
        xxhash.xxh3_64_intdigest(hash_buffer[a:b])
        for a, b in zip(starts.tolist(), stops.tolist())
    ]
    keys = np.array(
        [ngram_hashes[anchor_positions[starts]], digests], dtype=np.uint64
    ).view(np.int64)
    return np.array([starts, stops - starts, *keys])


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, _SLICE_BYTES):
        segment_refs = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        words = [text.split() for text in _values(chunk["text"])]
        row_indices = np.repeat(
            np.arange(len(chunk)), chunk["wanted"].value_lengths()
        ).tolist()
        texts = [
            b" ".join(words[row_idx][start : start + size])
            for row_idx, start, size in zip(
                row_indices,
                _values(segment_refs["first"]),
                _values(segment_refs["size"]),
            )
        ]
        yield segment_refs.select([*_SEGMENT_KEY, "copies"]).append_column(
            "text", pa.array(texts, pa.binary())
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, _SLICE_BYTES):
        removed_spans = [
            (
                merge_spans(zip(*map(_values, spans.values.flatten())))
                if spans.is_valid
                else []
            )
            for spans in chunk["spans"]
        ]
        words = [text.split() for text in _values(chunk["text"])]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": list(map(len, words)),
                "n_removed": [
                    sum(stop - start for start, stop in spans)
                    for spans in removed_spans
                ],
                "removed": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                "text": pa.array(
                    map(_join_words_outside_spans, words, removed_spans), pa.string()
                ),
            }
        )


def _join_words_outside_spans(words: list[bytes], spans: list[Span]) -> bytes:
    bounds = [0, *chain.from_iterable(spans), len(words)]
    return b" ".join(
        chain.from_iterable(words[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
    )


def _values(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()
