import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sightlake.llm import queries
from sightlake.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binary_quantize,
)
from tests.llm.documents import same_rows

SCHEMA = "id long, code binary"


def brute_force_neighbors(query_rows, codes, k):
    for query_id, query in query_rows:
        candidates = (
            (code_id, int.from_bytes(code))
            for code_id, code in codes
            if len(code) == len(query)
        )
        ranked = sorted(
            ((int.from_bytes(query) ^ code).bit_count(), code_id)
            for code_id, code in candidates
        )
        yield from (
            (query_id, rank, code_id, distance)
            for rank, (distance, code_id) in enumerate(ranked[:k], 1)
        )


def test_embedding_neighbors_match_brute_force(spark, corpus_dir, table):
    vectors = table("embeddings", "vec_id", "embedding")
    codes = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = brute_force_neighbors(
        [row for row in codes if row[0] % 100 == 0], codes, 10
    )
    assert same_rows(queries.hamming_neighbors(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    "rows, width", [(1, 1), (2, 3), (300, 1), (3_000, 8), (500, 17)]
)
def test_multi_index_returns_exact_top_k(rows, width):
    rng = np.random.default_rng(rows)
    codes = rng.integers(0, 256, (rows, width), np.uint8)
    index = MultiIndex(codes)
    for query in [codes[0], ~codes[0], *rng.integers(0, 256, (20, width), np.uint8)]:
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        for k in {1, min(10, rows), rows}:
            assert (
                index.nearest(query, k)[0].tolist()
                == np.argsort(distances, kind="stable")[:k].tolist()
            )


def test_handles_edge_cases_ties_and_skew_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    valid_rows = [(i, b"\x0f\xf0" if i % 3 else rng.bytes(2)) for i in range(200)]
    valid_rows += [(3, b"\xff\xff"), (500, b"abc"), (501, b"abd")]
    query_rows = [*valid_rows[:7], *valid_rows[-3:], (900, b"alone")]
    invalid_rows = [(None, b"\x0f\xf0"), (600, None), (601, b"")]
    input_dfs = [
        spark.createDataFrame([*rows, *rows[:2], *invalid_rows], SCHEMA).withColumn(
            "shard", lit("extra")
        )
        for rows in (query_rows, valid_rows)
    ]
    neighbors_df = find_nearest_neighbors(*input_dfs, k=4, shard_rows=16, block_rows=4)
    assert same_rows(
        neighbors_df.collect(), brute_force_neighbors(query_rows, valid_rows, 4)
    )


def test_empty_inputs_produce_no_neighbors(spark):
    df = spark.createDataFrame([(1, b"a")], SCHEMA)
    assert (
        find_nearest_neighbors(df, df.limit(0)).collect()
        == find_nearest_neighbors(df.limit(0), df).collect()
        == []
    )


def test_binary_quantize_encodes_signs(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 1e-30, -0.0, 2.0],
        [],
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(binary_quantize(col("vector"))).collect()] == [
        b"\x86\x80",
        None,
        None,
    ]
