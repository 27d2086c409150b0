"""Resolve linked rows into chains of any length, finding each row's root and position.

Pointer jumping needs a shuffle for every doubling of the chain length. To limit that cost, linked
rows are first co-located, and the links within each Arrow batch are collapsed into segments.
Only the few links between segments are then resolved with Spark joins.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators.groups import with_group_aggregates
from sightlake.runtime import (
    Materializer,
    broadcast_if_small,
    materialize,
    scratch_tables,
)
from sightlake.schema import to_ddl

_SEGMENT_TYPES = {"piece": "string", "step": "bigint", "size": "bigint"}


def resolve_chains(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Replace the link column ``parent_col`` with ``chain_id``, ``step_no`` and ``chain_length``.

    ``parent_col`` holds the string ``key_col`` value of the preceding row, or null. No key may be
    referenced twice and the links must be acyclic. The result is correct for any partitioning and
    row order, but is computed faster when the rows of each chain are co-located.
    """

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_indices = (
                pc.index_in(batch[parent_col], batch[key_col]).fill_null(-1).to_numpy()
            )
            roots, positions = _find_chain_roots(parent_indices)
            segment_columns = [
                batch[key_col].take(roots),
                pa.array(positions),
                pa.array(np.bincount(roots)[roots]),
            ]
            yield pa.record_batch(
                batch.columns + segment_columns,
                names=[*batch.schema.names, *_SEGMENT_TYPES],
            )

    segmented_df = materialize(
        df.mapInArrow(assign_segments, to_ddl({**dict(df.dtypes), **_SEGMENT_TYPES}))
    )
    heads_df = segmented_df.filter(f"step = 1 AND {parent_col} IS NOT NULL")
    tails_df = segmented_df.filter("step = size")
    links_df = heads_df.select("piece", "size", parent_col).join(
        tails_df.selectExpr(
            f"{key_col} AS {parent_col}", "piece AS origin", "size AS offset"
        ),
        parent_col,
    )
    with scratch_tables(df.sparkSession, "chains") as checkpoint:
        offsets_df = broadcast_if_small(
            materialize(
                _compute_segment_offsets(
                    checkpoint(links_df.drop(parent_col)), checkpoint
                )
            )
        )
    return with_sql_columns(
        segmented_df.join(offsets_df, "piece", "left"),
        chain_id="coalesce(origin, piece)",
        step_no="coalesce(offset, 0) + step",
        chain_length="coalesce(total, size)",
    ).drop(parent_col, "origin", "offset", "total", *_SEGMENT_TYPES)


def _find_chain_roots(parent_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's root index and 1-based position, given its parent index (-1 for a root)."""
    roots = np.where(parent_indices < 0, np.arange(len(parent_indices)), parent_indices)
    depths = (parent_indices >= 0).astype(np.int64)
    while (roots[roots] != roots).any():
        depths = depths + depths[roots]
        roots = roots[roots]
    return roots, depths + 1


def _compute_segment_offsets(
    links_df: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Compute ``origin``, ``offset`` and ``total`` length for each segment of a multi-segment chain.

    Each link initially points to the preceding segment, and the distance it spans doubles with
    every iteration. Resolved links are removed from the left side of the join, which keeps its
    join keys unique.
    """
    if links_df.isEmpty():
        return links_df.selectExpr("piece", "origin", "offset", "size AS total")
    resolved_dfs, pending_df = [], links_df
    while not resolved_dfs or not pending_df.isEmpty():
        all_links_df = reduce(DataFrame.unionByName, resolved_dfs, pending_df)
        ancestors_df = all_links_df.selectExpr(
            "piece AS origin", "origin AS beyond", "offset AS more"
        )
        updated_df = checkpoint(
            pending_df.join(ancestors_df, "origin", "left").selectExpr(
                "piece",
                "size",
                "coalesce(beyond, origin) AS origin",
                "offset + coalesce(more, 0) AS offset",
                "beyond IS NOT NULL AS moved",
            )
        )
        resolved_dfs.append(updated_df.filter("NOT moved").drop("moved"))
        pending_df = updated_df.filter("moved").drop("moved")

    descendants_df = reduce(DataFrame.unionByName, resolved_dfs)
    roots_df = descendants_df.selectExpr(
        "origin AS piece", "0L AS size", "origin", "0L AS offset"
    )
    segments_df = descendants_df.unionByName(roots_df.distinct())
    return with_group_aggregates(
        segments_df, ["origin"], total="max(offset + size)"
    ).drop("size")
