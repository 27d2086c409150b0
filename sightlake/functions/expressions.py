"""Small helpers for applying SQL expressions to DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quote(text: str) -> str:
    """Quote ``text`` as an SQL string literal, also preventing Spark's ``${...}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_all(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(quote, values))


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as an SQL expression over ``df``."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_wide_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Apply ``with_sql_columns`` for a wide projection that computes a full record.

    Whole-stage code generation would emit one method too large for the JVM to JIT-compile, halving
    throughput. Wrapping the last column in a higher-order function makes Spark generate many small
    methods instead. Queries that prune that column still use whole-stage code generation.
    """
    name, sql = columns.popitem()
    return with_sql_columns(
        df, **columns, **{name: f"transform(array({sql}), same -> same)[0]"}
    )


def aggregate_by(df: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute measures, each given as an SQL aggregate."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )
