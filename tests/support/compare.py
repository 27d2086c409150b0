"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).collect()
    return sorted(tuple(row) if len(columns) > 1 else row[0] for row in rows)


def assert_rows(df, expected, ignore=()):
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Extra keys in the expected dictionaries are ignored.
    """
    columns = [name for name in df.columns if name not in ignore]

    def to_multiset(rows):
        return Counter(
            tuple("NaN" if r[c] != r[c] else r[c] for c in columns) for r in rows
        )

    actual_rows = to_multiset(collect_dicts(df))
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(diff, key=str)[:3]
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert expected.num_rows
    assert_rows(df, expected.to_pylist())
