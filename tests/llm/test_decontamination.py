import random

from sightlake.llm import queries
from sightlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.brute_force import find_contained_items
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose, same_rows

COLUMNS = ("doc_id", "item_id", "n_shared", "n_shingles")


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_corpus_matches_brute_force(spark, corpus_dir, table):
    expected = find_contained_items(
        table("documents", "doc_id", "text"), table("benchmark", "item_id", "text")
    )
    assert expected
    assert same_rows(
        queries.benchmark_contamination(spark, corpus_dir).select(*COLUMNS).collect(),
        expected,
    )


def test_edited_items_of_varying_length_match_brute_force(spark):
    rng, prefix = random.Random(0), prose(-1, 9)
    items = [
        (i, f"{prefix * (i % 2)} {prose(1_000 + i, 3 + 4 * i)}") for i in range(40)
    ]
    docs = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(2 + len(words) // 20)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((doc_id, f"{prose(doc_id, rng.randrange(400))} {' '.join(words)}"))
    expected = find_contained_items(docs, items)
    assert 100 < len(expected) < 280
    matches_df = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, items)
    )
    assert same_rows(matches_df.select(*COLUMNS).collect(), expected)


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = prose(30, 14).split()
    long_text_suffix = " ".join(prose(9, 40_000).split()[-20:])
    items = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, None),
        (3, "?!"),
        (4, long_text_suffix),
    ]
    items += [
        (None, prose(6, 60)),
        (5, prose(7, 50)),
        (5, prose(8, 50)),
        (6, "two spaces"),
    ]
    overlapping_rows = [
        (20, " ".join(words[:12])),
        (21, " ".join(words[:11])),
        (22, ",\n".join(words).upper()),
    ]
    rows = [*EDGE_CASE_ROWS, *overlapping_rows]
    docs_df = make_documents_df(spark, rows)

    actual = (
        find_contamination(docs_df, make_benchmark_df(spark, items))
        .select(*COLUMNS)
        .collect()
    )
    assert same_rows(actual, find_contained_items(rows, items))
    assert (20, 1, 8, 10) in actual
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        1,
        2,
        3,
        4,
        7,
        21,
        2**63 - 1,
    ]


def test_empty_inputs_produce_no_matches(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, make_benchmark_df(spark, [(1, prose(1, 20))])
        ).collect()
        == []
    )
    assert drop_contaminated(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
