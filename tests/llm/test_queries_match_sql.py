import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sightlake.llm import queries
from tests.llm.documents import EDGE_CASE_ROWS, prose
from tests.support.compare import assert_matches_sql

QUERY_SQL_PAIRS = [
    (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    (queries.hamming_neighbors, queries.HAMMING_NEIGHBORS_SQL),
    (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
]
# Maps each table name to (key column, value column, synthetic values).
EXTRA_ROWS = {
    "documents": (
        "doc_id",
        "text",
        [*(text for _, text in EDGE_CASE_ROWS), "echo " * 36, "once " * 35],
    ),
    "benchmark": (
        "item_id",
        "text",
        [None, "", "?!", "WORD", prose(70, 20).title(), f"{prose(8, 20)} x y"],
    ),
    "embeddings": (
        "vec_id",
        "embedding",
        [None, [], [1.0, float("nan")], [None, 2.0, 0.0], [-1.0]],
    ),
}


@pytest.fixture(scope="module")
def folder(corpus_dir, tmp_path_factory):
    """Copy the corpus tables and append edge-case rows with IDs divisible by 100."""
    path = tmp_path_factory.mktemp("stated")
    for name, (key, column, values) in EXTRA_ROWS.items():
        source = pq.read_table(f"{corpus_dir}/{name}.parquet")
        rows = [{key: 100 * i, column: value} for i, value in enumerate(values, 10**6)]
        extended = pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)])
        pq.write_table(extended, path / f"{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)
