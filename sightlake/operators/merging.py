"""Upsert staged detections into stored detections, keeping the latest version of each id.

The latest version has the greatest ``ingestion_date`` string, with nulls sorting lowest. Ties go to
staged rows over stored rows, then to the staged row with the greatest values in stored column order.
This is a total order, so the result does not depend on row order, duplicates, or how the rows are
batched into merges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from sightlake.functions.expressions import aggregate_by
from sightlake.schema import STORED_COLUMNS

_VALUE_COLUMNS = [
    name for name in STORED_COLUMNS if name not in ("detection_id", "ingestion_date")
]
_VERSION_STRUCT = f"struct(ingestion_date, from_stage, {', '.join(_VALUE_COLUMNS)})"


def find_conflicting_ids(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the staged ids that have another staged or stored row. Other ids need no conflict resolution."""
    all_ids_df = staged.selectExpr("detection_id", "true AS is_staged").union(
        stored.selectExpr("detection_id", "false")
    )
    flagged_df = aggregate_by(
        all_ids_df, ["detection_id"], is_contested="any(is_staged) AND count(*) > 1"
    )
    return flagged_df.filter("is_contested").select("detection_id")


def latest_versions(staged: DataFrame) -> DataFrame:
    """Return the latest staged row for each id."""
    latest_df = aggregate_by(
        _with_version_rank(staged, "true"),
        ["detection_id"],
        winner=f"max({_VERSION_STRUCT})",
    )
    return latest_df.select("detection_id", "winner.*").selectExpr(*STORED_COLUMNS)


def select_upserts(
    latest: DataFrame, stored: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``latest_versions`` rows that are new or supersede the stored row.

    The ``keep`` columns are copied from the matching stored row. ``stored`` must have one row per id.
    If it already has a ``from_stage`` column, those values are used for tie-breaking.
    """
    stored_versions_df = _with_version_rank(stored, "false", keep).selectExpr(
        "detection_id", f"{_VERSION_STRUCT} AS rival", *keep
    )
    joined_df = _with_version_rank(latest, "true").join(
        stored_versions_df, "detection_id", "left"
    )
    return joined_df.filter(f"rival IS NULL OR {_VERSION_STRUCT} > rival").selectExpr(
        *STORED_COLUMNS, *keep
    )


def select_inserts(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the rows that a merge would insert for ids that are not yet stored."""
    return latest_versions(staged).join(
        stored.select("detection_id"), "detection_id", "anti"
    )


def summarize_changes(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the rows that a merge would insert, update and leave unchanged for each source."""
    versions_df = aggregate_by(
        _with_version_rank(stored.drop("from_stage"), "false").unionByName(
            _with_version_rank(staged, "true")
        ),
        ["detection_id"],
        winner=f"max({_VERSION_STRUCT})",
        earlier=f"max({_VERSION_STRUCT}) FILTER (WHERE NOT from_stage)",
    )
    latest_version, stored_version = (
        col(name).dropFields("from_stage") for name in ("winner", "earlier")
    )
    compared_df = versions_df.select(
        "winner.source_id",
        isnull("earlier").alias("is_new"),
        (latest_version == stored_version).alias("same"),
    )
    return aggregate_by(
        compared_df,
        ["source_id"],
        inserted="count_if(is_new)",
        updated="count_if(NOT same)",
        unchanged="count_if(same)",
    )


def _with_version_rank(
    df: DataFrame, from_stage: str, keep: Sequence[str] = ()
) -> DataFrame:
    rank_sql = (
        "from_stage" if "from_stage" in df.columns else f"{from_stage} AS from_stage"
    )
    return df.selectExpr(*STORED_COLUMNS, rank_sql, *keep)
