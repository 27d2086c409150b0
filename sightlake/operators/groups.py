"""Per-group operations that handle data skew.

A window function sends a whole group to one task. These helpers either reduce the groups before
the shuffle, or detect skewed groups first and use a separate plan that spreads them across tasks.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.runtime import broadcast_if_small, materialize

MAX_ROWS_PER_GROUP = 100_000
BROADCAST_KEYS = 10_000


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in the column ``name``.

    For ``n`` up to 1,000, Spark also applies the limit in every map task, which reduces skewed
    groups before the shuffle.
    """
    ranked_df = with_sql_columns(
        df, **{name: f"row_number() {_over_clause(keys, order_by)}"}
    )
    return ranked_df.filter(f"{name} <= {n}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group according to the SQL sort expressions in ``order_by``."""
    return top_rows(df, keys, order_by, 1, "_place").drop("_place")


def find_skewed_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys with more than ``limit`` rows. Only the key columns are read and shuffled."""
    return df.groupBy(*keys).count().filter(f"count > {limit}").drop("count")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into (unmatched, matched) rows by the keys in ``keys_df``. Keys must not be null.

    ``keys_df`` is evaluated eagerly. If it is empty (the common case), the result is ``(df, None)``
    and the caller's plan needs no second branch. A small key set is broadcast; a large one uses a
    shuffle join, where adaptive query execution splits any skewed partitions.
    """
    collected_keys = [key.asDict() for key in keys_df.take(BROADCAST_KEYS + 1)]
    if not collected_keys:
        return df, None
    if len(collected_keys) <= BROADCAST_KEYS:
        keys_table = pa.Table.from_pylist(collected_keys)
        keys_df = broadcast(df.sparkSession.createDataFrame(keys_table, keys_df.schema))
    else:
        keys_df = materialize(keys_df)
    return df.join(keys_df, keys_df.columns, "anti"), df.join(
        keys_df, keys_df.columns, "semi"
    )


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the groups of at most ``limit`` rows from the larger ones, if there are any."""
    return split_by_keys(df, find_skewed_keys(df, keys, limit))


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    limit: int = MAX_ROWS_PER_GROUP,
) -> DataFrame:
    """Add 0-based row numbers within each group, sorted ascending by the ``order_by`` expressions.

    Skewed groups are range partitioned. Each range is numbered in its own task, then offset by
    the row count of the preceding ranges.
    """
    non_skewed_df, skewed_df = split_skewed_groups(df, keys, limit)
    numbered_df = with_sql_columns(
        non_skewed_df, **{name: f"row_number() {_over_clause(keys, order_by)} - 1L"}
    )
    if skewed_df is None:
        return numbered_df

    # Range bounds come from random sampling, so materialize the partitions before using them twice.
    partitioned_df = skewed_df.repartitionByRange(*map(expr, [*keys, *order_by]))
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    offsets_df = aggregate_by(partitioned_df, range_keys, _size="count(*)").selectExpr(
        *range_keys, f"sum(_size) {_over_clause(keys, ['_range'])} - _size AS _offset"
    )
    range_numbered_df = with_sql_columns(
        partitioned_df, _place=f"row_number() {_over_clause(range_keys, order_by)} - 1"
    )
    skewed_numbered_df = with_sql_columns(
        range_numbered_df.join(offsets_df, range_keys), **{name: "_offset + _place"}
    )
    return numbered_df.unionByName(
        skewed_numbered_df.drop("_range", "_offset", "_place")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_ROWS_PER_GROUP,
    /,
    **measures: str,
) -> DataFrame:
    """Add group-level SQL aggregates to every row.

    Skewed groups are aggregated map-side and the small result is joined back, which avoids
    shuffling their rows.
    """
    non_skewed_df, skewed_df = split_skewed_groups(df, keys, limit)
    windowed_df = with_sql_columns(
        non_skewed_df,
        **{name: f"{sql} {_over_clause(keys)}" for name, sql in measures.items()},
    )
    if skewed_df is None:
        return windowed_df
    aggregates_df = broadcast_if_small(
        materialize(aggregate_by(skewed_df, keys, **measures))
    )
    return windowed_df.unionByName(skewed_df.join(aggregates_df, list(keys)))


def _over_clause(keys: Sequence[str], order_by: Sequence[str] = ()) -> str:
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{order_clause})"
