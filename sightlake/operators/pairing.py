"""Key salting for equi-joins, to spread skewed keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.runtime import Materializer, broadcast_if_small

MAX_BUILD_ROWS_PER_KEY = 64


def salt_join_sides(
    probe_side: DataFrame,
    build_side: DataFrame,
    join_keys: Sequence[str],
    materializer: Materializer,
    limit: int = MAX_BUILD_ROWS_PER_KEY,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key to both sides, capping build rows per key at roughly ``limit``.

    Probe rows are replicated for every salt of their key, and dropped if the key has no build rows.
    """
    salt_counts = broadcast_if_small(
        materializer(
            aggregate_by(build_side, join_keys, salts=f"ceil(count(*) / {limit})")
        )
    )
    return (
        with_sql_columns(
            probe_side.join(salt_counts, list(join_keys)),
            salt="explode(sequence(0, salts - 1))",
        ).drop("salts"),
        with_sql_columns(
            build_side.join(salt_counts, list(join_keys)),
            salt="pmod(xxhash64(*), salts)",
        ).drop("salts"),
    )
