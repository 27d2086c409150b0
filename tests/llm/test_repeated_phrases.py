from hashlib import sha256

import pytest

from sightlake.llm import queries, repeated_phrases
from sightlake.llm.repeated_phrases import remove_repeated_passages
from tests.llm.brute_force import remove_repeated_windows, split_words
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose, same_rows


def expected_rows(rows, window):
    deduplicated = remove_repeated_windows([text for _, text in rows], window)
    return [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(words),
            " ".join(words),
        )
        for (doc_id, text), words in zip(rows, deduplicated)
    ]


def assert_matches_brute_force(spark, rows, window):
    actual = (
        remove_repeated_passages(make_documents_df(spark, rows), window)
        .drop("removed")
        .collect()
    )
    assert same_rows(actual, expected_rows(rows, window))


def test_corpus_matches_brute_force(spark, corpus_dir, table):
    expected = expected_rows(table("documents", "doc_id", "text"), 35)
    expected_hashed = [
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in expected
    ]
    assert same_rows(
        queries.repeated_passages(spark, corpus_dir).collect(), expected_hashed
    )


def test_handles_edge_cases_and_window_size_boundary(spark):
    full_window = prose(20, 35)
    short_passage = prose(21, 34)
    boundary_texts = [
        f"{prose(22, 40)} {full_window} {prose(23, 40)}",
        full_window.replace(" ", "\n\t"),
        f"{short_passage} one",
        f"{short_passage} two",
        full_window.upper(),
        f"{prose(24, 36)} between {prose(24, 36)}",
        "again " * 35,
        "more " * 36,
        "tick tock " * 3_000,
    ]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_ROWS, *enumerate(boundary_texts, 100)], 35
    )


@pytest.mark.parametrize("window, vocabulary", [(1, 5_000), (9, 3)])
def test_removes_random_overlaps_with_small_vocabulary(spark, window, vocabulary):
    assert_matches_brute_force(
        spark, [(i, prose(i, i, vocabulary)) for i in range(90)], window
    )


def test_skewed_phrase_is_sharded_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(repeated_phrases, "_SHARD_WORDS", 300)
    common_phrase = prose(0, 30)
    rows = [
        (i, f"{prose(i, 12, 2)} {common_phrase} {prose(-i - 999, 30)}")
        for i in range(1, 150)
    ]
    assert_matches_brute_force(
        spark, [*rows, *((1_000 + i, prose(5, 80)) for i in range(70))], 35
    )


def test_removed_spans_use_word_offsets(spark):
    docs_df = make_documents_df(spark, [(1, "x a b c y a b z"), (2, "b c")])
    actual = {
        row.doc_id: (row.removed, row.text)
        for row in remove_repeated_passages(docs_df, 2).collect()
    }
    assert actual == {1: ([(1, 4), (5, 7)], "x y z"), 2: ([(0, 2)], "")}


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
