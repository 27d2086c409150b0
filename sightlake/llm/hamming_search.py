"""Exact nearest neighbor search over binary codes using incremental multi-index hashing.

Codes are hash-partitioned into shards and queries into blocks. Each task indexes its shard by several
segments of the code and probes them at increasing radii until the search covers the k-th smallest
distance (Norouzi, Punjani and Fleet, 2012). The per-shard top-k results are then merged per query.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    lit,
    lpad,
    nanvl,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from sightlake.llm import ragged
from sightlake.runtime import scratch_tables, stored

_TILE_KEY = ["width", "shard", "block"]
_NEIGHBOR_SCHEMA = "query_id long, query_code binary, neighbor_id long, distance long"


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to one bit per component, set if the component is positive.

    A null or empty vector returns null. Null and NaN components map to 0, and the last byte is zero-padded.
    """

    def pack_hex_byte(offset: Column) -> Column:
        components = (nanvl(get(vector, offset + bit), lit(0.0)) for bit in range(8))
        bits = [
            when(component > 0, 0x80 >> bit).otherwise(0)
            for bit, component in enumerate(components)
        ]
        return lpad(F.hex(sum(bits)), 2, "0")

    offsets = sequence(lit(0), size(vector) - 1, lit(8))
    return when(
        size(vector) > 0, unhex(array_join(transform(offsets, pack_hex_byte), ""))
    )


def find_nearest_neighbors(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    shard_rows: int = 2**20,
    block_rows: int = 2**16,
) -> DataFrame:
    """Return the ``k`` nearest codes for each query as ``query_id, rank, neighbor_id, distance``.

    Both inputs have an integer ``id`` and a binary ``code``; other columns are ignored. Ties go to
    the smaller id, and a query that is also in ``codes`` matches itself. Only codes of the query's
    length are compared, so a query may have fewer than ``k`` neighbors, or none. Rows with a null id
    or a null or empty code are dropped. Duplicate rows count once, and different codes with the same
    id count separately. ``shard_rows`` and ``block_rows`` control the codes and queries per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = codes.sparkSession
    with scratch_tables(spark, "hamming") as materialize:
        # Identical codes tie for every query, so only their k smallest ids can reach the top k.
        rank = row_number().over(Window.partitionBy("code").orderBy("id"))
        corpus = materialize(
            _distinct_valid_codes(codes)
            .withColumn("tie", rank)
            .filter(col("tie") <= k)
            .drop("tie")
        )
        valid_queries = materialize(_distinct_valid_codes(queries))
        num_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(corpus.count() / shard_rows),
        )
        num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, k)

        query_tiles = _replicate_to_tiles(
            valid_queries, "block", num_blocks, "shard", num_shards
        )
        code_tiles = _replicate_to_tiles(
            corpus, "shard", num_shards, "block", num_blocks
        )
        candidates = query_tiles.cogroup(code_tiles).applyInArrow(
            search, _NEIGHBOR_SCHEMA
        )
        query_window = Window.partitionBy("query_id", "query_code").orderBy(
            "distance", "neighbor_id"
        )
        top_k = candidates.withColumn("rank", row_number().over(query_window)).filter(
            col("rank") <= k
        )
        return stored(
            top_k.select("query_id", "rank", "neighbor_id", "distance"), "neighbors"
        )


def _distinct_valid_codes(df: DataFrame) -> DataFrame:
    df = df.select(col("id").cast("long").alias("id"), "code")
    return df.filter(col("id").isNotNull() & (octet_length("code") > 0)).distinct()


def _replicate_to_tiles(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash rows into buckets, replicate them for each bucket of the other input, and group by tile."""
    replicated = df.select(
        "id",
        "code",
        octet_length("code").alias("width"),
        pmod(xxhash64("id", "code"), lit(num_buckets)).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )
    # Tiles are small but compute-heavy, so set the partition count to prevent size-based coalescing.
    return replicated.repartition(2 * num_buckets * num_replicas, *_TILE_KEY).groupBy(
        *_TILE_KEY
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard, k = shard.sort_by("id"), min(k, len(shard))
    neighbors = np.empty((len(block), 2, k), dtype=np.int64)
    if neighbors.size:
        index = MultiIndex(_codes_to_matrix(shard["code"]))
        for i, query in enumerate(_codes_to_matrix(block["code"])):
            neighbors[i] = index.nearest(query, k)
    repeated_queries = block.take(np.repeat(np.arange(len(block)), k))
    return pa.table(
        {
            "query_id": repeated_queries["id"],
            "query_code": repeated_queries["code"],
            "neighbor_id": shard["id"].take(neighbors[:, 0].ravel()),
            "distance": neighbors[:, 1].ravel(),
        }
    )


def _codes_to_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_numpy()), np.uint8).reshape(len(codes), -1)


class MultiIndex:
    """Index over one shard, with a hash table for each code segment of about log2(rows) bits."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._seen = np.zeros(len(codes), dtype=bool)
        num_bits = 8 * codes.shape[1]
        num_segments = math.ceil(num_bits / len(codes).bit_length())
        self._tables = [
            _SegmentTable(codes, bits)
            for bits in np.array_split(np.arange(num_bits), num_segments)
        ]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the ``k`` nearest codes. Requires at least ``k`` codes."""
        keys = [table.keys(query) for table in self._tables]
        rows = distances = np.empty(0, dtype=np.int64)
        # Each iteration increases one segment's radius by one bit. Any unseen code exceeds the probed
        # radius in every segment, so its total distance is greater than ``search_radius``.
        for search_radius in count():
            radius, segment = divmod(search_radius, len(self._tables))
            new_rows = self._tables[segment].rows_at(keys[segment], radius)
            new_rows = new_rows[~self._seen[new_rows]]
            self._seen[new_rows] = True
            new_distances = np.bitwise_count(self._codes[new_rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate([distances, new_distances])
            if np.count_nonzero(within_radius := distances <= search_radius) >= k:
                break
        self._seen[rows] = False
        rows = rows[within_radius]
        distances = distances[within_radius]
        top_k = np.lexsort((rows, distances))[:k]
        return rows[top_k], distances[top_k]


class _SegmentTable:
    """Lookup table from the value of a contiguous bit segment to a shard's row indices."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray):
        self._bits = bits
        keys = self.keys(codes)
        values = np.arange(2 ** len(bits))
        self._rows = np.argsort(keys)
        self._sizes = np.bincount(keys, minlength=len(values))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._flips = [
            values[np.bitwise_count(values) == radius]
            for radius in range(len(bits) + 2)
        ]

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Extract the segment's value from a single code or an array of codes."""
        return sum(
            (codes[..., bit // 8].astype(np.int64) >> bit % 8 & 1) << shift
            for shift, bit in enumerate(self._bits.tolist())
        )

    def rows_at(self, key: int, radius: int) -> np.ndarray:
        """Return the indices of rows whose segment differs from ``key`` in exactly ``radius`` bits."""
        buckets = self._flips[radius] ^ key
        return self._rows[
            ragged.concat_ranges(self._starts[buckets], self._sizes[buckets])
        ]
