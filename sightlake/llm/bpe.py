"""Byte-level BPE as Spark expressions over a literal rank map.

Each task groups its documents into blocks and deduplicates the words in each block. A higher-order
aggregate applies the BPE merges to each distinct word, and documents look up their words' token ids
by index. No text is shuffled, so frequent words cause no skew. Since most blocks would encode the same
common words, a bounded number of them are pre-encoded into a cache table that every task reads.
"""

import base64
import heapq
import json
import logging
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    crc32,
    flatten,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    substring,
    transform,
    when,
)

from sightlake.llm import ragged
from sightlake.llm.expressions import let
from sightlake.llm.pieces import SPLIT_PATTERN, dictionary_encode_pieces
from sightlake.llm.texts import select_id_and_text, slice_batches
from sightlake.runtime import Materializer, scratch_tables, stored
from sightlake.sources.task_files import open_file

log = logging.getLogger(__name__)

# Each part of a word is packed into one integer: the rank of its merge with the next part in the high
# bits, and its byte offset in the low bits. The minimum is then the best merge, leftmost on ties.
_OFFSET_BITS = 8
_NO_RANK = 2 ** (31 - _OFFSET_BITS) - 1
_MAX_WORD_BYTES = 2**_OFFSET_BITS - 1
_WORD = regex.compile(SPLIT_PATTERN)
_SLICE_BYTES = 1024**2
_BLOCK_SCHEMA = """
    words array<struct<bytes: binary, ids: array<int>>>,
    docs array<struct<doc_id: long, words: array<int>>>
"""
_WORD_CACHE_SCHEMA = pa.schema({"bytes": pa.binary(), "ids": pa.list_(pa.int32())})
# Limit the number and length of cached words to bound per-task memory.
_COMMON_WORDS = 2**20
_MAX_CACHED_WORD_BYTES = 24
_WORD_CACHE_FILE_COUNT = 6


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to merge rank. A token's rank is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if (
            max(self.ranks.values()) >= _NO_RANK
            or max(map(len, self.ranks)) > _MAX_WORD_BYTES
        ):
            raise ValueError(
                f"Ranks must be below {_NO_RANK}, tokens at most {_MAX_WORD_BYTES} bytes"
            )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = 8 * 1024**2,
    warm_up_docs: int = 80_000,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, encoding each pre-tokenized word separately.

    Null or empty text yields no ids, and there are no special tokens. Null document ids and duplicate
    rows pass through, and other columns are ignored. Merges of equal rank apply left to right. Texts
    and words may have any length. The last two arguments only affect performance: ``block_bytes`` is
    the amount of text within which words are deduplicated, and ``warm_up_docs`` is the approximate
    number of documents sampled to build the word cache.
    """
    texts = select_id_and_text(docs)
    rank_map = _build_rank_map(docs.sparkSession, vocabulary)
    sample = texts.sample(min(1.0, warm_up_docs / max(texts.count(), 1)), seed=0)
    with scratch_tables(docs.sparkSession, "bpe") as materialize:
        common = _find_common_words(
            _build_blocks(sample, vocabulary, [], block_bytes), materialize
        )
        common = common.withColumn("rank_map", rank_map).withColumn(
            "ids", _encode_word(col("bytes"), vocabulary)
        )
        cache_files = stored(common.drop("rank_map"), "common-words").inputFiles()

    def encode_documents(word_token_ids: Column) -> Column:
        def encode_document(doc: Column) -> Column:
            ids = flatten(
                transform(doc["words"], lambda word_index: word_token_ids[word_index])
            )
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("docs", encode_document)

    encoded = transform(
        "words",
        lambda word: coalesce(word["ids"], _encode_word(word["bytes"], vocabulary)),
    )
    blocks = _build_blocks(texts, vocabulary, cache_files, block_bytes).withColumn(
        "rank_map", rank_map
    )
    return blocks.select(inline(let(encoded, encode_documents)))


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; unknown ids become U+FFFD."""
    return concat_token_bytes(
        ids, {rank: token for token, rank in vocabulary.ranks.items()}
    )


def concat_token_bytes(ids: Column, id_to_piece: Mapping[int, bytes]) -> Column:
    """Look up the bytes of each token id and concatenate them in order."""
    base64_pieces = [None] * (max(id_to_piece) + 1)
    for token_id, piece in id_to_piece.items():
        base64_pieces[token_id] = base64.b64encode(piece).decode()
    # Spark can only concatenate string arrays in linear time. The casts do not alter the bytes.
    pieces = from_json(lit(json.dumps(base64_pieces)), "array<binary>").cast(
        "array<string>"
    )
    tokens = transform(ids, lambda token_id: get(pieces, token_id))
    return array_join(tokens, "", "\ufffd").cast("binary")


def _build_rank_map(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    """Build the token-to-rank lookup, hash-bucketed because Spark map lookups are linear scans.

    The lookup is a scalar subquery over a literal one-row table. Spark then sends it to tasks as one
    packed constant, and does not print megabytes of it in every query plan description.
    """
    buckets = [[] for _ in vocabulary.ranks]
    for entry in vocabulary.ranks.items():
        buckets[zlib.crc32(entry[0]) % len(buckets)].append(entry)
    literal = pa.array([buckets], pa.list_(pa.map_(pa.binary(), pa.int32())))
    return spark.createDataFrame(pa.table({"rank_map": literal})).scalar()


def _encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a word's bytes as token ids. The row must have the vocabulary's ``rank_map`` column."""

    def token_ids(rank_map: Column) -> Column:
        return let(
            word,
            lambda bound: _MergeExpressions(
                bound, rank_map, len(vocabulary.ranks)
            ).ids(),
        )

    return let(col("rank_map"), token_ids)


@dataclass(frozen=True)
class _MergeExpressions:
    """Builder for the expressions that apply BPE merges to one word."""

    word: Column
    rank_map: Column
    buckets: int

    def ids(self) -> Column:
        """Return the word's id if it is a single token, otherwise the ids after applying all merges."""
        length = octet_length(self.word)
        pair_ends = sequence(lit(2), length)
        pairs = transform(pair_ends, lambda end, start: self._part(start, end))
        # The last byte has nothing to merge with, and a sentinel marks the end of the word.
        tail = array(
            *(lit(_NO_RANK << _OFFSET_BITS) + end for end in (length - 1, length))
        )
        merged = aggregate(
            pair_ends, _concat_arrays(pairs, tail), self._merge_best, self._part_ids
        )
        word_rank = self._rank(self.word)
        return when(word_rank.isNull(), merged).otherwise(array(word_rank))

    def _merge_best(self, parts: Column, _: Column) -> Column:
        def merge(best: Column, index: Column) -> Column:
            prev_start, merged_end, next_end = (
                _offset(get(parts, index + delta)) for delta in (-1, 2, 3)
            )
            merged = self._part(_offset(best), next_end)
            rest = F.slice(parts, index + 3, _MAX_WORD_BYTES)
            return when(index == 0, _concat_arrays(array(merged), rest)).otherwise(
                _concat_arrays(
                    F.slice(parts, 1, index - 1),
                    array(self._part(prev_start, merged_end), merged),
                    rest,
                )
            )

        def merge_step(best: Column) -> Column:
            position = array_position(parts, best).cast("int") - 1
            is_done = best >= _NO_RANK << _OFFSET_BITS
            return when(is_done, parts).otherwise(
                let(position, lambda index: merge(best, index))
            )

        return let(array_min(parts), merge_step)

    def _part_ids(self, parts: Column) -> Column:
        return transform(
            F.slice(parts, 2, _MAX_WORD_BYTES),
            lambda end, index: self._rank(
                self._between(_offset(parts[index]), _offset(end))
            ),
        )

    def _part(self, start: Column, merged_end: Column) -> Column:
        def pack(offset: Column) -> Column:
            rank = coalesce(
                self._rank(self._between(offset, merged_end)), lit(_NO_RANK)
            )
            return shiftleft(rank, _OFFSET_BITS).bitwiseOR(offset)

        return let(start, pack)

    def _between(self, start: Column, end: Column) -> Column:
        return substring(self.word, start + 1, end - start)

    def _rank(self, token: Column) -> Column:
        return let(
            token, lambda bound: self.rank_map[crc32(bound) % self.buckets][bound]
        )


def _offset(part: Column) -> Column:
    return part.bitwiseAND(_MAX_WORD_BYTES)


def _concat_arrays(*arrays: Column) -> Column:
    return flatten(array(*arrays))


def _find_common_words(blocks: DataFrame, keep: Materializer) -> DataFrame:
    """Return the ``bytes`` of the short words that occur in the most blocks."""
    words = blocks.select(inline("words")).filter(
        octet_length("bytes") <= _MAX_CACHED_WORD_BYTES
    )
    counts = keep(
        words.groupBy("bytes").agg(count("*").alias("blocks")).filter("blocks > 1")
    )
    histogram = sorted(counts.groupBy("blocks").count().collect(), reverse=True)
    running_totals = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            row.blocks
            for row, total in zip(histogram, running_totals)
            if total > _COMMON_WORDS
        ),
        0,
    )
    common = counts.filter(col("blocks") > cutoff).select("bytes")
    return common.repartition(_WORD_CACHE_FILE_COUNT)


def _read_word_cache(uris: list[str]) -> pa.Table:
    """Read the cached words and their ids. On failure the task re-encodes them, with the same result."""
    tables = [_WORD_CACHE_SCHEMA.empty_table()]
    try:
        for uri in uris:
            with open_file(unquote(uri)) as file:
                tables.append(
                    pq.ParquetFile(file)
                    .read(use_threads=False)
                    .cast(_WORD_CACHE_SCHEMA)
                )
    except (OSError, pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        log.warning(
            "Encoding more slowly, because Arrow cannot read the common words: %s",
            error,
        )
    return pa.concat_tables(tables)


def _build_blocks(
    texts: DataFrame, vocabulary: Vocabulary, cache_files: list[str], block_bytes: int
) -> DataFrame:
    """Return one row per block, holding its distinct words (with ids if cached) and its documents."""
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def group_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_cache = _read_word_cache(cache_files)
        parts = []
        buffered_bytes = 0
        for part in slice_batches(batches, min(block_bytes, _SLICE_BYTES)):
            parts.append(part)
            buffered_bytes += part.nbytes
            if buffered_bytes >= block_bytes:
                yield _block(parts, broadcast_ranks.value, word_cache)
                parts, buffered_bytes = [], 0
        if parts:
            yield _block(parts, broadcast_ranks.value, word_cache)
        # Python workers are reused across tasks and would otherwise retain their peak Arrow memory.
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(group_into_blocks, _BLOCK_SCHEMA)


def _block(
    parts: list[pa.RecordBatch], ranks: dict[bytes, int], word_cache: pa.Table
) -> pa.RecordBatch:
    pieces, piece_indices = dictionary_encode_pieces(part["text"] for part in parts)
    # Most pieces are already a single word, so only the rest are split individually in Python.
    is_word = pc.and_(
        pc.match_substring_regex(pieces, r"^ ?\pL+$"),
        pc.less_equal(pc.binary_length(pieces), _MAX_WORD_BYTES),
    )
    whole_words = pieces.filter(is_word).cast(pa.binary())
    split_pieces = [
        list(_split_words(piece, ranks))
        for piece in pieces.filter(pc.invert(is_word)).to_pylist()
    ]
    singletons = ragged.to_list_array(whole_words, np.ones(len(whole_words)))
    word_lists = pa.concat_arrays([pa.array(split_pieces, singletons.type), singletons])
    words_by_piece = word_lists.take(pc.subtract(pc.rank(is_word), 1))
    encoded = words_by_piece.values.dictionary_encode()
    distinct_words = encoded.dictionary
    word_indices = pa.ListArray.from_arrays(words_by_piece.offsets, encoded.indices)

    docs = pa.concat_arrays(
        pa.StructArray.from_arrays(
            [part["doc_id"], ragged.gather_lists(indices, word_indices)],
            ["doc_id", "words"],
        )
        for part, indices in zip(parts, piece_indices)
    )
    cache_hits = word_cache.filter(pc.is_in(word_cache["bytes"], distinct_words))
    cached_ids = (
        cache_hits["ids"]
        .take(pc.index_in(distinct_words, cache_hits["bytes"]))
        .combine_chunks()
    )
    words = pa.StructArray.from_arrays(
        [distinct_words, cached_ids], _WORD_CACHE_SCHEMA.names
    )
    return pa.record_batch(
        {
            "words": ragged.to_list_array(words, [len(words)]),
            "docs": ragged.to_list_array(docs, [len(docs)]),
        }
    )


def _split_words(piece: str, ranks: dict[bytes, int]) -> Iterator[bytes]:
    for word in map(str.encode, _WORD.findall(piece)):
        yield from (
            (word,)
            if len(word) <= _MAX_WORD_BYTES
            else _tokenize_long_word(word, ranks)
        )


def _tokenize_long_word(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokenize a word too long for the quadratic Spark aggregate, applying the same merges with a heap."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in end_by_start.items()]
