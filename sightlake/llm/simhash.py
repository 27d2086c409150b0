"""Near-duplicate detection using SimHash and an inverted index keyed by byte position and value.

Fingerprints within Hamming distance ``d`` share at least ``8 - d`` of their eight bytes, so one
half of the fingerprint contains at least half of those matching bytes. The index is therefore
partitioned into cells, each the intersection of that many posting lists from one half, and every
near-duplicate pair shares at least one cell. A task counts the matching bytes for each pair in a
cell using the posting lists of the remaining positions, verifies the pairs that meet the threshold,
and emits only a spanning forest of the verified pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from sightlake.llm import ragged
from sightlake.llm.components import find_connected_components
from sightlake.llm.texts import TEXT_KEY, pack_rows_with_key, text_key, sanitized_text
from sightlake.runtime import Materializer, broadcast_if_small, scratch_tables, stored

_SEED = 42
_HALVES = (range(0, 4), range(4, 8))
_SHINGLE_BATCH_SIZE = 2**16 - 1
# Cells with more fingerprints than this are split into tiles of roughly this size.
_TILE_SIZE = 2048


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for each row.

    Words are split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle forms a
    single shingle. Null or empty text has fingerprint zero and is matched like any other. Tied bit
    votes resolve to 0. Fingerprints within Hamming distance ``max_distance`` are connected, and
    ``component_id`` is the smallest non-null id in the connected component. Rows with null ids and
    duplicate rows are preserved, there is no length limit, and other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id, with nulls ordered last. Ties are broken by a hash of the
    row's content.
    """
    is_canonical = (col("text_id") == col("first.text_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*TEXT_KEY, is_canonical.alias("stays"))
        .count()
    )
    # Store only dropped or repeated keys. If they are few enough to broadcast, no text is shuffled.
    duplicate_keys = stored(key_counts.filter("NOT stays OR count > 1"), "duplicates")
    rows = pack_rows_with_key(docs)
    unique_rows = rows.join(
        broadcast_if_small(duplicate_keys.select(*TEXT_KEY)), TEXT_KEY, "left_anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(duplicate_keys.filter("stays").select(*TEXT_KEY)),
        TEXT_KEY,
        "left_semi",
    )
    content_hash = xxhash64(col("row").cast("string"))
    deduplicated_rows = tied_rows.groupBy(*TEXT_KEY).agg(
        min_by("row", content_hash).alias("row")
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column from the XXH64 hashes of its shingles."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, keep: Materializer
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("Shared bytes can vouch only for distances from 0 to 7 bits")
    n_key_bytes = (8 - max_distance + 1) // 2
    layouts = [
        key_positions
        for half in _HALVES
        for key_positions in combinations(half, n_key_bytes)
    ]

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            forests = [
                _find_spanning_edges(
                    members.values.to_numpy(), layouts[layout_idx], max_distance
                )
                for layout_idx, members in zip(
                    batch["layout"].to_numpy(), batch["members"]
                )
            ]
            yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["a", "b"])

    return _build_tiles(fingerprints, layouts, keep).mapInArrow(
        find_tile_edges, "a long, b long"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key and fingerprint, with its group's canonical document as ``first``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    fingerprint_col = fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
    with scratch_tables(docs.sparkSession, "simhash") as keep:
        doc_fingerprints = keep(docs.select(doc_id, *text_key(), fingerprint_col))
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *TEXT_KEY)
        distinct_fingerprints = keep(
            doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        roots = find_connected_components(
            find_near_duplicate_edges(distinct_fingerprints, max_distance, keep), keep
        )
        components = distinct_fingerprints.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        components = keep(
            components.withColumn("root", coalesce("root", "fingerprint"))
        )
        canonical_docs = keep(
            components.groupBy("root").agg(F.min("first").alias("first"))
        )
        groups = components.drop("first").join(canonical_docs, "root").drop("root")
        return stored(doc_fingerprints.join(groups, "fingerprint"), "near-duplicates")


def _build_tiles(
    fingerprints: DataFrame, layouts: list[tuple[int, ...]], keep: Materializer
) -> DataFrame:
    """Collect each cell's ``members``, splitting oversized cells into one tile per pair of blocks."""
    fingerprint_col = col("fingerprint")
    masks = [
        _to_signed_int(bytes(0xFF * (i in key_positions) for i in range(8)))
        for key_positions in layouts
    ]
    cells = posexplode(array(*(fingerprint_col.bitwiseAND(mask) for mask in masks)))
    entries = fingerprints.select(fingerprint_col, cells.alias("layout", "cell"))
    cell_sizes = keep(entries.groupBy("layout", "cell").count().filter("count > 1"))

    cell_size = col("count")
    n_blocks = when(cell_size <= _TILE_SIZE, 1).otherwise(
        ceil(2 * cell_size / _TILE_SIZE)
    )
    block_id = pmod(xxhash64(fingerprint_col), n_blocks)
    # Grouping by a single struct forces a new shuffle, which spreads a skewed cell across partitions.
    block_key = struct(
        "layout", "cell", n_blocks.alias("blocks"), block_id.alias("own")
    ).alias("block")
    blocks = (
        entries.join(cell_sizes, ["layout", "cell"])
        .groupBy(block_key)
        .agg(collect_list(fingerprint_col).alias("members"))
    )

    other_block_id = explode(sequence(lit(0), col("block.blocks") - 1))
    block_pairs = blocks.select(
        "block.*", "members", other_block_id.alias("other")
    ).filter("blocks = 1 OR own != other")
    block_pairs = block_pairs.withColumn(
        "tile", expr("least(own, other) * blocks + greatest(own, other)")
    )
    # Tiles are small but CPU-heavy, so set the partition count to stop AQE from coalescing by size.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles = block_pairs.repartition(n_partitions, "layout", "cell", "tile").groupBy(
        "layout", "cell", "tile"
    )
    return tiles.agg(flatten(collect_list("members")).alias("members")).select(
        "layout", "members"
    )


def _find_spanning_edges(
    members: np.ndarray, key_positions: tuple[int, ...], max_distance: int
) -> np.ndarray:
    """Return a 2 x n array of edges from each non-root tile member to its component's root.

    The root is the smallest fingerprint in the connected component.
    """
    members, n_members = np.sort(members), len(members)
    byte_matrix = members.astype("<i8").view(np.uint8).reshape(n_members, 8)
    match_counts = np.triu(
        np.full((n_members, n_members), len(key_positions), dtype=np.uint8), 1
    )
    for position in set(range(8)).difference(key_positions):
        match_counts[_find_posting_list_pairs(byte_matrix[:, position])] += 1
    left, right = np.nonzero(match_counts >= 8 - max_distance)
    within_distance = (
        np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
        <= max_distance
    )
    left = left[within_distance]
    right = right[within_distance]

    root = np.arange(n_members)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(n_members)
    return np.stack([members[is_non_root], members[root[is_non_root]]])


def _find_posting_list_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs (i < j) that share a posting list for one byte position."""
    postings = np.argsort(values, kind="stable")
    next_positions = np.arange(1, len(values) + 1)
    pair_counts = (
        np.searchsorted(values[postings], values[postings], side="right")
        - next_positions
    )
    return (
        np.repeat(postings, pair_counts),
        postings[ragged.concat_ranges(next_positions, pair_counts)],
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return _to_signed_int(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _to_signed_int(little_endian_bytes: bytes) -> int:
    return int.from_bytes(little_endian_bytes, "little", signed=True)
