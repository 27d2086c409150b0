"""Incrementally merge staged rows into the final table, at a cost that scales with the changes.

The stage table is never truncated, but merges are idempotent. The final table records the last
merged load as a high-water mark, and the next merge reads only later loads.
"""

import logging

from pyspark.sql import DataFrame

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators import id_filter, merging
from sightlake.runtime import COMPACT_PARQUET, scratch_tables, sortable_splits
from sightlake.schema import STORED_COLUMNS
from sightlake.sources.final import get_partition_ids
from sightlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_stage(warehouse: Warehouse) -> DataFrame:
    """Merge all pending stage table loads into the final table and return it."""
    stage = warehouse.stage
    watermarks = warehouse.final.merged_loads(warehouse.generation)
    last_merged = watermarks.latest()
    last_load = stage.last_load()
    merge_rows(warehouse, stage.read(after=last_merged))
    if last_load > last_merged:
        watermarks.commit(last_load)
    log.info("Merged %s into %s", stage.table, warehouse.final_table)
    return warehouse.spark.table(warehouse.final_table)


def merge_rows(warehouse: Warehouse, staged: DataFrame) -> None:
    """Idempotently upsert staged rows. They are visible to readers when the call returns.

    The full scan of the final table reads only IDs, to find partitions containing an existing
    version. Partitions with updates are rewritten, and new IDs are appended. Full rows are
    shuffled only if their ID may have more than one version.
    """
    final = warehouse.final
    generation = f"{warehouse.generation}"
    with scratch_tables(warehouse.spark, "merge", **COMPACT_PARQUET) as materialize:
        incoming = materialize(staged.selectExpr(*STORED_COLUMNS))
        if not (row_count := incoming.count()):
            return
        existing_ids = final.read().select("detection_id", "part")
        conflicting_ids = materialize(
            merging.find_conflicting_ids(
                incoming, id_filter.prefilter_by_ids(existing_ids, incoming, row_count)
            )
        )
        inserts = incoming
        with sortable_splits(warehouse.spark):
            if not conflicting_ids.isEmpty():
                upserts = materialize(
                    _resolve_conflicts(warehouse, incoming, conflicting_ids)
                )
                updates = with_sql_columns(
                    upserts.filter("part IS NOT NULL"), generation=generation
                )
                final.update(updates, get_partition_ids(updates))
                inserts = id_filter.filter_definite_misses(incoming, conflicting_ids)
                inserts = inserts.unionByName(
                    upserts.filter("part IS NULL").drop("part")
                )
            final.append(with_sql_columns(inserts, generation=generation))


def _resolve_conflicts(
    warehouse: Warehouse, incoming: DataFrame, conflicting_ids: DataFrame
) -> DataFrame:
    """Select upserts from the possibly conflicting rows, each with the ``part`` of any row it replaces."""
    final = warehouse.final
    if len(partition_ids := final.parts()) > 1:
        existing_ids = id_filter.filter_possible_matches(
            final.read().select("detection_id", "part"), conflicting_ids
        )
        partition_ids = get_partition_ids(
            existing_ids.join(conflicting_ids, "detection_id", "semi")
        )
    existing = id_filter.filter_possible_matches(
        final.read(partition_ids), conflicting_ids
    )
    existing = with_sql_columns(
        existing, from_stage=f"generation <=> {warehouse.generation}"
    )
    latest = merging.latest_versions(
        id_filter.filter_possible_matches(incoming, conflicting_ids)
    )
    return merging.select_upserts(latest, existing, keep=["part"])
