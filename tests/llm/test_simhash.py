import random

import numpy as np
import pyarrow as pa
import pytest

from sightlake.llm import queries, simhash
from sightlake.llm.components import find_connected_components
from sightlake.runtime import scratch_tables
from tests.llm import brute_force
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose, same_rows


def test_corpus_matches_brute_force(spark, corpus_dir, table):
    doc_ids, texts = zip(*sorted(table("documents", "doc_id", "text")))
    fingerprints = list(map(brute_force.simhash, texts))
    component_ids = [
        doc_ids[i] for i in brute_force.connected_components(fingerprints, 3)
    ]
    expected = zip(doc_ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert same_rows(queries.simhash_groups(spark, corpus_dir).collect(), expected)


def test_handles_edge_cases_ties_and_short_texts(spark):
    extra_rows = [
        (20, "WORD"),
        (21, "two shingles tie here"),
        (22, "É"),
        (23, "é"),
        (24, "la " * 70_000),
    ]
    rows = [*EDGE_CASE_ROWS, *extra_rows]
    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    component_ids = {2: 1, 3: 1, 20: 4}
    expected = [
        (doc_id, brute_force.simhash(text), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert same_rows(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (None, "word"), (0, prose(8, 50))]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        0,
        1,
        4,
        5,
        6,
        7,
        7,
        2**63 - 1,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.near_duplicate_groups(no_docs).collect() == []
    assert simhash.drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("max_distance, tile_size", [(3, 16), (6, 2048)])
def test_finds_components_with_skewed_buckets_and_random_bit_flips(
    spark, monkeypatch, max_distance, tile_size
):
    monkeypatch.setattr(simhash, "_TILE_SIZE", tile_size)
    rng = random.Random(max_distance)
    centers = [rng.getrandbits(64) for _ in range(150)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 8)))
        for _ in range(900)
    )
    neighbors = [
        center ^ mask
        for center, mask in zip(centers * 3 + centers[:1] * 450, flip_masks)
    ]
    fingerprints = np.unique(np.array(centers + neighbors, np.uint64).view(np.int64))

    with scratch_tables(spark, "test") as materialize:
        fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
        roots = dict(
            find_connected_components(
                simhash.find_near_duplicate_edges(
                    fingerprints_df, max_distance, materialize
                ),
                materialize,
            ).collect()
        )
    expected = fingerprints[
        brute_force.connected_components(fingerprints.view(np.uint64), max_distance)
    ]
    assert [
        roots.get(value, value) for value in fingerprints.tolist()
    ] == expected.tolist()


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(-60, 60), 120)
    with scratch_tables(spark, "test") as materialize:
        edges_df = spark.createDataFrame(pa.table({"a": nodes[1:], "b": nodes[:-1]}))
        assert same_rows(
            find_connected_components(edges_df, materialize).collect(),
            ((node, -60) for node in range(-59, 60)),
        )
