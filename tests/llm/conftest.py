import os

import pyarrow.parquet as pq
import pytest

from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def table(corpus_dir):
    """Return a function that reads selected columns of a corpus table as row tuples."""

    def read_rows(name, *columns):
        return list(
            zip(
                *pq.read_table(f"{corpus_dir}/{name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_rows
