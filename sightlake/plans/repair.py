"""Rebuild the ledger from the rows stored in the warehouse."""

from pyspark.sql import DataFrame

from sightlake.functions.expressions import aggregate_by
from sightlake.sources.warehouse import Warehouse


def repair_ledger(warehouse: Warehouse) -> DataFrame:
    """Replace the ledger with the distinct IDs in the stage and final tables.

    Returns one row per ID in the old or new ledger, with its entry counts before and after and
    whether it was added, removed or kept. An interrupted repair leaves the previous ledger active.
    """
    ledger = warehouse.ledger
    previous_entries = warehouse.ledger.read()
    staged_ids, final_ids = (
        table.read().select("detection_id")
        for table in (warehouse.stage, warehouse.final)
    )
    ledger.replace(staged_ids.union(final_ids))

    entries = previous_entries.selectExpr("*", "true AS was").union(
        ledger.read().selectExpr("*", "false")
    )
    count_exprs = {
        "entries_before": "count_if(was)",
        "entries_after": "count_if(NOT was)",
    }
    action_expr = "CASE 0 WHEN entries_before THEN 'added' WHEN entries_after THEN 'removed' ELSE 'kept' END"
    return aggregate_by(entries, ["detection_id"], **count_exprs).selectExpr(
        "detection_id", f"{action_expr} AS action", *count_exprs
    )
