"""Incrementally sync media folder changes without rerunning detection on unchanged files."""

from pyspark.sql import DataFrame

from sightlake.functions.expressions import aggregate_by
from sightlake.plans.classify import DetectionSettings, classify_media
from sightlake.plans.flows import load_and_merge
from sightlake.runtime import broadcast_if_small, scratch_tables, stored
from sightlake.schema import SOURCE_COLUMNS
from sightlake.sources.media import list_media
from sightlake.sources.warehouse import Warehouse

_SOURCE_KEYS = list(SOURCE_COLUMNS)
_CHANGE_TYPE_EXPR = """CASE
    WHEN earlier IS NULL THEN 'added'
    WHEN state IS NULL THEN 'removed'
    WHEN state = earlier THEN 'unchanged'
    ELSE 'replaced'
END"""


def sync_media(
    warehouse: Warehouse, media: DataFrame, settings: DetectionSettings
) -> DataFrame:
    """Sync the final table with the current media files and return a change summary per file.

    A file counts as replaced if its modification time or size changed since the last run. The summary
    has each file's ``change``, its final table row counts before and after, and its total area after.
    The file snapshot is written last, so the next run completes an interrupted sync.
    """
    snapshots = warehouse.seen_media
    with scratch_tables(warehouse.spark, "sync") as materialize:
        state_expr = "struct(string(modified_at) AS modified_at, size_bytes) AS state"
        current = materialize(list_media(media).selectExpr(*_SOURCE_KEYS, state_expr))
        previous = (
            snapshots.read() if snapshots.version() else current.limit(0)
        ).withColumnRenamed("state", "earlier")
        files = materialize(
            current.join(previous, _SOURCE_KEYS, "full").selectExpr(
                *_SOURCE_KEYS, f"{_CHANGE_TYPE_EXPR} AS change"
            )
        )
        stats_before = materialize(
            aggregate_by(warehouse.final.read(), _SOURCE_KEYS, rows_before="count(*)")
        )

        changed = files.filter("change <> 'unchanged'")
        if not changed.isEmpty():
            delete_sources(warehouse, broadcast_if_small(changed.select(*_SOURCE_KEYS)))
            _detect_in_sources(
                warehouse,
                media,
                changed.filter("change <> 'removed'").select(*_SOURCE_KEYS),
                settings,
            )
            snapshots.write(current)

        metric_exprs = {"rows_after": "count(*)", "area_after": "sum(area_pixels)"}
        stats_after = aggregate_by(warehouse.final.read(), _SOURCE_KEYS, **metric_exprs)
        return stored(
            files.join(stats_before, _SOURCE_KEYS, "left")
            .join(stats_after, _SOURCE_KEYS, "left")
            .fillna(0),
            "synced",
        )


def delete_sources(warehouse: Warehouse, sources: DataFrame) -> None:
    """Delete the given sources' rows from the stage and final tables, and their IDs from the ledger.

    The ledger is updated first because the IDs can no longer be looked up once the rows are deleted.
    """
    warehouse.stage.recover(warehouse.ledger)
    with scratch_tables(warehouse.spark, "forget") as materialize:
        final_ids = materialize(
            warehouse.final.read()
            .join(sources, _SOURCE_KEYS, "semi")
            .select("detection_id", "part")
        )
        staged_ids = (
            warehouse.stage.read()
            .join(sources, _SOURCE_KEYS, "semi")
            .select("detection_id")
        )
        ids_to_delete = materialize(staged_ids.union(final_ids.select("detection_id")))
        if not ids_to_delete.isEmpty():
            warehouse.ledger.replace(
                warehouse.ledger.read().join(ids_to_delete, "detection_id", "anti")
            )
            warehouse.stage.remove(sources)
            warehouse.final.remove(final_ids)


def _detect_in_sources(
    warehouse: Warehouse,
    media: DataFrame,
    sources: DataFrame,
    settings: DetectionSettings,
) -> None:
    if source_types := [
        row.source_type for row in sources.select("source_type").distinct().collect()
    ]:
        selected_media = media.join(broadcast_if_small(sources), _SOURCE_KEYS, "semi")
        mode = "all" if len(source_types) > 1 else f"{source_types[0]}s"
        classify_media(
            selected_media,
            settings,
            warehouse.staging_folder,
            warehouse.annotated_folder,
            mode,
        )
        load_and_merge(warehouse)
