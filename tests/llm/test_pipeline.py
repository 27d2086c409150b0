import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sightlake.llm.pieces import vocabulary_path
from sightlake.llm.queries import RANK_FILE
from sightlake.llm.secret_scan import find_secrets
from sightlake.runtime import stored
from tests.llm import brute_force
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df, prose


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a corpus directory with all-positive quality labels and a single-item benchmark."""
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"doc_id": range(8), "quality": [1] * 8}), path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [prose(70, 30)]}), path / "benchmark.parquet"
    )
    return str(path)


def test_applies_all_stages_to_corpus(spark, corpus_dir, table):
    actual = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = dict(table("documents", "doc_id", "text"))
    labels = dict(table("labels", "doc_id", "quality"))
    assert len(actual) > 0.7 * len(texts)
    assert sum(labels.get(row.doc_id) == 0 for row in actual) <= 1
    assert len({texts[row.doc_id] for row in actual}) == len(actual)
    output_docs = [(row.doc_id, row.text) for row in actual]
    assert not brute_force.find_contained_items(
        output_docs, table("benchmark", "item_id", "text")
    )
    assert any("[REDACTED]" in row.text for row in actual)
    assert all(
        (row.text == texts[row.doc_id]) != bool(find_secrets(texts[row.doc_id]))
        for row in actual
    )
    reference_encoding = brute_force.tiktoken_encoding(vocabulary_path(RANK_FILE))
    assert all(
        row.ids == reference_encoding.encode_ordinary(row.text)
        and not find_secrets(row.text)
        for row in actual
    )


def test_all_stages_handle_edge_cases(spark, folder):
    # The password is a fake test value.
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, "my password: hunter22")]
    ).selectExpr("*", "0L AS n_chars")
    input_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder), "test")
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [13, 10, 9, 9]
    assert docs_df.filter("doc_id = 20").select("text", "n_chars").collect() == [
        ("my password: [REDACTED]", 23)
    ]
    encoded = {
        row.doc_id: row
        for row in corpus_pipeline.encode_tokens(spark, docs_df, folder).collect()
    }
    assert len(encoded) == 9 and encoded[1] == (1, 0, [], "")


def test_empty_corpus_returns_no_rows(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
