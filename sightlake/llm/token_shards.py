"""ORC storage for token ids, supporting stripe-by-stripe reads for training and document lookups.

The output directory contains two tables. ``tokens`` has one file per shard, each covering a range
of document ids in ascending order, with run-length encoded integers, a row index, and Bloom filters
on ``doc_id``. ``shards`` is the manifest, with one row per shard recording its offset in the token
stream. The manifest is written last, so it also serves as a completion marker.
"""

import json
import math
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from sightlake.llm import ragged
from sightlake.llm.pieces import dictionary_encode_pieces
from sightlake.llm.texts import select_id_and_text, slice_batches
from sightlake.runtime import broadcast_if_small

_TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARD_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"
_PIECE_CACHE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.list_(pa.int32())})
_SLICE_BYTES = 12 * 1024**2
_MAX_CACHED_PIECES = 2_000_000
_PIECES_PER_CALL = 32


def write_token_shards(
    docs: DataFrame,
    base_path: str,
    tokenizer_path: str,
    eos_token_id: int,
    docs_per_shard: int = 50_000,
    stripe_bytes: int = 16 * 1024**2,
    index_stride: int = 1_000,
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``eos_token_id``, and write to a new directory.

    Null or empty text produces only the EOS token, and special token strings in the input are
    encoded as ordinary text. Every row is written, with null ids first and duplicate ids ordered by
    a hash of their text. Text is never truncated, other columns are ignored, and empty input
    produces empty tables. ``index_stride`` is the number of documents per row index entry.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_broadcast.value, eos_token_id)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for chunk in slice_batches(batches, _SLICE_BYTES):
            ids = encoder.encode(chunk["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard_id, dtype=np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )
            tokens_written += offsets[-1]

    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(docs.count() / docs_per_shard)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1_000,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_docs.mapInArrow(encode_shard, _TOKEN_SCHEMA).write.options(
        **orc_options
    ).orc(f"{base_path}/tokens")
    _build_shard_manifest(spark, base_path).write.orc(f"{base_path}/shards")


def read_token_shards(spark: SparkSession, base_path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

    Tasks read stripes independently. Filters on ``doc_id`` are pushed down to the ORC reader, which
    uses statistics and Bloom filters to skip files, stripes and row groups.
    """
    shard_offsets = broadcast_if_small(
        read_shard_manifest(spark, base_path).select("shard", "start")
    )
    return (
        _read_tokens(spark, base_path)
        .join(shard_offsets, "shard")
        .select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )
    )


def read_shard_manifest(spark: SparkSession, base_path: str) -> DataFrame:
    """Read each shard's document id range, size and start offset in the token stream."""
    return spark.read.schema(_SHARD_MANIFEST_SCHEMA).orc(f"{base_path}/shards")


def _read_tokens(spark: SparkSession, base_path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{base_path}/tokens")


def _build_shard_manifest(spark: SparkSession, base_path: str) -> DataFrame:
    shard_stats = (
        _read_tokens(spark, base_path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # An unpartitioned window is safe here because there is one row per file, not per document.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("start", cumulative_tokens - col("n_tokens"))


class _Encoder:
    """Per-task tokenizer wrapper. For byte-level BPE, caches the token ids of each distinct piece."""

    def __init__(self, tokenizer_json: str, eos_token_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _is_plain_byte_level_bpe(self._tokenizer)
        self._end_id = eos_token_id
        self._known = _PIECE_CACHE_SCHEMA.empty_table()
        # A byte-level vocabulary uses one character per byte, so token length equals byte length.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(int)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, with the EOS token appended."""
        ids = (
            self._encode_by_piece(texts)
            if self._by_piece
            else self._encode_whole(texts)
        )
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return ragged.to_list_array(ids_with_eos, np.diff(offsets) + 1)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_by_piece(self, texts: pa.Array) -> pa.ListArray:
        pieces, (piece_indices,) = dictionary_encode_pieces([texts])
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known = _PIECE_CACHE_SCHEMA.empty_table()
        cache_rows = pc.index_in(pieces, self._known["piece"])
        is_miss = cache_rows.is_null()
        n_cached = len(self._known)
        self._known = pa.concat_tables(
            [self._known, self._encode_pieces(pieces.filter(is_miss))]
        )
        cache_rows = pc.replace_with_mask(
            cache_rows, is_miss, np.arange(n_cached, len(self._known), dtype=np.int32)
        )
        return ragged.gather_lists(
            piece_indices, self._known["ids"].take(cache_rows).combine_chunks()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Table:
        """Encode pieces in batches, then use byte offsets to split the token ids by piece."""
        # A space followed by a letter always starts a new word, so a piece with that prefix can be
        # safely concatenated to the previous one.
        run_starts = np.flatnonzero(
            pc.invert(pc.match_substring_regex(pieces, r"^ \pL"))
        )
        run_starts = np.union1d(run_starts, np.arange(0, len(pieces), _PIECES_PER_CALL))
        runs = pc.binary_join(
            ragged.to_list_array(pieces, np.diff(run_starts, append=len(pieces))), ""
        )
        ids = []
        for batch in batched(runs.to_pylist(), _PIECES_PER_CALL):
            ids += self._tokenizer.encode_batch_fast(
                [batch], True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        end_offsets = (
            self._token_bytes[ids]
            .cumsum()
            .searchsorted(np.cumsum(pc.binary_length(pieces)), "right")
        )
        return pa.table(
            [pieces, ragged.to_list_array(ids, np.diff(end_offsets, prepend=0))],
            schema=_PIECE_CACHE_SCHEMA,
        )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens reproduce the input bytes exactly."""
    model = tokenizer.model
    if (
        tokenizer.normalizer is not None
        or tokenizer.pre_tokenizer is None
        or not isinstance(model, BPE)
    ):
        return False
    if model.continuing_subword_prefix or model.end_of_word_suffix:
        return False
    if None in map(model.token_to_id, ByteLevel.alphabet()):
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return expected_config.items() <= pre_tokenizer_config.items() and all(
        token.special for token in added_tokens
    )
