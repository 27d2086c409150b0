"""Data quality audits of what cleaning and loading drop, and what they do not validate."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from sightlake.functions import colors, naming, parsing
from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.geometry import grid_region
from sightlake.functions.numbers import is_finite, safe_divide
from sightlake.operators.cleaning import HAS_KEYS, IS_VALID, QUALITY_RULES, coerce_types
from sightlake.operators.enrichment import add_class_names
from sightlake.operators.groups import with_group_aggregates
from sightlake.schema import (
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    STORED_COLUMNS,
)

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def find_rejected_rows(staging_rows: DataFrame) -> DataFrame:
    """Return every staging row that cleaning drops, with the first applicable rejection reason.

    Ids and sources keep their raw staged values. Duplicates reference the line that was kept.
    """
    violation_cases = " ".join(
        f"WHEN NOT {rule} THEN '{name}'" for name, rule in QUALITY_RULES.items()
    )
    typed_rows = coerce_types(
        with_sql_columns(staging_rows, raw_id="detection_id", raw_source="source_id")
    )
    validated_rows = typed_rows.selectExpr(
        "line_id",
        "run_no",
        "raw_id",
        "raw_source",
        f"CASE WHEN NOT {HAS_KEYS} THEN 'null_key' {violation_cases} END AS fault",
        # A row without a key cannot be a duplicate, so it gets a unique deduplication key.
        f"IF({HAS_KEYS}, concat('id ', raw_id), concat('line ', string(line_id))) AS copy_of",
    )
    with_first_line = with_group_aggregates(
        validated_rows, ["copy_of"], first_line="min(line_id)"
    )
    return with_first_line.selectExpr(
        "line_id",
        "run_no",
        "raw_id AS detection_id",
        "raw_source AS source_id",
        "IF(line_id > first_line, 'duplicate', fault) AS reason",
        "IF(line_id > first_line, first_line, NULL) AS first_line_id",
    ).filter("reason IS NOT NULL")


def count_coercion_losses(staging_rows: DataFrame) -> DataFrame:
    """Count the missing, unreadable, truncated and intact values in each numeric column."""
    stack_args = ", ".join(
        f"'{c}', {RECORD_TYPES[c] != 'double'}, {c}" for c in NUMERIC_COLUMNS
    )
    unpivoted = staging_rows.selectExpr(
        f"stack({len(NUMERIC_COLUMNS)}, {stack_args}) AS (column_name, whole, text)"
    )
    outcome_expr = f"""CASE
        WHEN number IS NULL THEN IF({parsing.is_missing("text")}, 'missing', 'unreadable')
        WHEN whole AND try_cast(number AS int) IS NULL THEN 'unreadable'
        WHEN whole AND number <> rint(number) THEN 'truncated'
        ELSE 'intact'
    END"""
    classified = with_sql_columns(
        with_sql_columns(unpivoted, number=parsing.parse_double("text")),
        outcome=outcome_expr,
    )
    outcomes = ("missing", "unreadable", "truncated", "intact")
    count_exprs = {
        f"{name}_values": f"count_if(outcome = '{name}')" for name in outcomes
    }
    column_names = staging_rows.sparkSession.sql(
        f"SELECT explode(array{NUMERIC_COLUMNS}) AS column_name"
    )
    return aggregate_by(
        classified.unionByName(column_names, allowMissingColumns=True),
        ["column_name"],
        **count_exprs,
    )


def find_duplicate_id_conflicts(staging_rows: DataFrame) -> DataFrame:
    """Return duplicate ids with their copy and version counts.

    An id is ``lost`` when it has a valid copy but deduplication keeps an invalid one.
    """
    content_columns = [name for name in RECORD_COLUMNS if name != "ingestion_date"]
    keyed_rows = coerce_types(staging_rows).filter(HAS_KEYS)
    versions = aggregate_by(
        keyed_rows, content_columns, lines="count(*)", first_line="min(line_id)"
    )
    return aggregate_by(
        with_sql_columns(versions, is_valid=IS_VALID),
        ["detection_id"],
        copies="sum(lines)",
        versions="count(*)",
        first_line_id="min(first_line)",
        valid_copies="sum(IF(is_valid, lines, 0))",
        lost="bool_or(is_valid) AND NOT min_by(is_valid, first_line)",
    ).filter("copies > 1")


def find_source_name_collisions(numbered_boxes: DataFrame) -> DataFrame:
    """Find file names that appear in multiple directories and count the resulting id collisions."""
    with_path = with_sql_columns(
        numbered_boxes, path=naming.strip_trailing_slashes("source_path")
    )
    box_counts = aggregate_by(
        with_path, ["source_id", "detection_id", "path"], boxes="count(*)"
    )
    by_path = aggregate_by(box_counts, ["source_id", "path"], boxes="sum(boxes)")
    by_id = aggregate_by(
        box_counts, ["source_id", "detection_id"], boxes="sum(boxes)", paths="count(*)"
    )
    # Both branches reference ``boxes`` so that Spark can reuse the box numbering and shuffle.
    path_stats = aggregate_by(
        by_path, ["source_id"], paths="count(boxes)", first_path="min(path)"
    )
    id_stats = aggregate_by(
        by_id, ["source_id"], boxes="sum(boxes)", colliding_ids="count_if(paths > 1)"
    )
    return path_stats.filter("paths > 1").join(id_stats, "source_id")


def reconcile_ids(**tables: DataFrame) -> DataFrame:
    """Count the distinct ids found in each combination of the named tables.

    Ids are tagged with a bit per table and unioned, so one aggregation replaces a chain of outer
    joins.
    """
    tagged_ids = (
        table.selectExpr("detection_id", f"{1 << bit} AS place")
        for bit, table in enumerate(tables.values())
    )
    id_bitmasks = aggregate_by(
        reduce(DataFrame.union, tagged_ids), ["detection_id"], found="bit_or(place)"
    )
    combinations = aggregate_by(
        id_bitmasks, ["found"], ids="count(*)", first_id="min(detection_id)"
    )
    flag_exprs = (
        f"bit_get(found, {bit}) = 1 AS in_{name}" for bit, name in enumerate(tables)
    )
    return combinations.selectExpr(*flag_exprs, "ids", "first_id")


def compute_ledger_coverage(
    stored: DataFrame, loaded_ids: DataFrame, previous_ids: DataFrame
) -> DataFrame:
    """Count stored rows per source: total, in the ledger, and added to it since ``previous_ids``."""
    ledger_entries = loaded_ids.selectExpr("detection_id", "true AS is_current").union(
        previous_ids.selectExpr("detection_id", "false")
    )
    ledger_status = aggregate_by(
        ledger_entries,
        ["detection_id"],
        noted="max(is_current)",
        added="min(is_current)",
    )
    return aggregate_by(
        stored.join(ledger_status, "detection_id", "left"),
        ["source_id"],
        final_rows="count(*)",
        noted_rows="count_if(noted)",
        newly_noted_rows="count_if(added)",
    )


def find_blocked_corrections(
    cleaned: DataFrame, loaded_ids: DataFrame, stored: DataFrame
) -> DataFrame:
    """Find newer, changed versions of stored detections that the ledger blocks from loading."""
    compared_columns = [
        name
        for name in STORED_COLUMNS
        if name not in ("detection_id", "ingestion_date")
    ]
    change_exprs = ", ".join(
        f"IF(staged.{name} <=> stored.{name}, NULL, '{name}')"
        for name in compared_columns
    )
    corrections = (
        cleaned.alias("staged")
        .join(stored.alias("stored"), "detection_id")
        .filter("staged.ingestion_date IS NOT NULL")
        .filter(
            "stored.ingestion_date IS NULL OR staged.ingestion_date > stored.ingestion_date"
        )
        .selectExpr(
            "detection_id",
            "staged.source_id",
            "stored.ingestion_date AS stored_date",
            "staged.ingestion_date AS staged_date",
            f"concat_ws(',', {change_exprs}) AS changed_columns",
        )
        .filter("changed_columns <> ''")
    )
    return corrections.join(
        loaded_ids.select("detection_id").distinct(), "detection_id", "semi"
    )


def profile_column_completeness(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and count of non-null, non-empty values."""
    profile_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes, 1):
        value_expr = f"nullif({name}, '')" if dtype == "string" else name
        profile_exprs.append(
            f"struct({position}, '{name}', '{dtype}', count({value_expr}))"
        )
    profile = aggregate_by(df, [], entries=f"array({', '.join(profile_exprs)})")
    return profile.selectExpr(
        "inline(entries) AS (column_no, column_name, column_type, filled_rows)"
    )


def derived_column_audit(detections: DataFrame) -> DataFrame:
    """Recompute derived columns from their stored inputs and return one row per mismatch."""
    x_norm = safe_divide("center_x", "frame_width")
    y_norm = safe_divide("center_y", "frame_height")
    expected_exprs = {
        "detection_id": naming.detection_id(),
        "width": "bigint(x_max) - x_min",
        "height": "bigint(y_max) - y_min",
        "area_pixels": "bigint(width) * height",
        "bbox_area_ratio": safe_divide(
            "area_pixels", "bigint(frame_width) * frame_height"
        ),
        "center_x": "x_min + width / 2D",
        "center_y": "y_min + height / 2D",
        "center_x_norm": x_norm,
        "center_y_norm": y_norm,
        "position_region": grid_region(x_norm, y_norm),
        "dominant_color_name": colors.nearest_color_name(),
        "timestamp_sec": safe_divide("frame_number", "fps"),
    }
    recomputed = with_sql_columns(
        detections,
        **{f"expected_{name}": expr for name, expr in expected_exprs.items()},
    )
    mismatch_exprs = ", ".join(
        f"IF({_matches_expected(name)}, NULL, '{name}')" for name in expected_exprs
    )
    mismatches = recomputed.selectExpr(
        "detection_id",
        f"explode(split(concat_ws(',', {mismatch_exprs}), ',')) AS column_name",
        "source_id",
    )
    return mismatches.filter("column_name <> ''")


def _matches_expected(column: str) -> str:
    expected_column = f"expected_{column}"
    if RECORD_TYPES[column] != "double":
        return f"{column} = {expected_column}"
    # Stored doubles have lost precision, so compare with an absolute and a relative tolerance.
    tolerance = f"0.0001D + 0.00001D * abs({expected_column})"
    return f"{is_finite(expected_column)} AND abs({column} - {expected_column}) <= {tolerance}"


def sweep_thresholds(
    raw_boxes: DataFrame,
    classes: DataFrame,
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count the boxes and detector passes retained for each class and confidence threshold.

    Boxes are pre-aggregated by the highest threshold they meet, so only the counts are exploded
    across thresholds.
    """
    threshold_cases = " ".join(
        f"WHEN confidence >= {p}D / 100 THEN {p}"
        for p in sorted(threshold_percents)[::-1]
    )
    binned_boxes = with_sql_columns(
        raw_boxes,
        reach=f"IF({is_finite('confidence')}, CASE {threshold_cases} END, NULL)",
    )
    passes = aggregate_by(binned_boxes, ["class_id", "pass_id"], reach="max(reach)")
    unit_counts = binned_boxes.selectExpr(
        "class_id", "reach", "1 AS boxes", "0 AS passes"
    ).union(passes.selectExpr("class_id", "reach", "0 AS boxes", "1 AS passes"))
    histogram = aggregate_by(
        unit_counts, ["class_id", "reach"], boxes="sum(boxes)", passes="sum(passes)"
    )
    thresholds_expr = (
        f"explode(array({', '.join(map(str, threshold_percents))})) AS threshold_pct"
    )
    retained_counts = aggregate_by(
        histogram.selectExpr("*", thresholds_expr),
        ["class_id", "threshold_pct"],
        boxes="sum(IF(reach >= threshold_pct, boxes, 0))",
        passes="sum(IF(reach >= threshold_pct, passes, 0))",
    )
    with_class_names = add_class_names(retained_counts, classes)
    return with_class_names.select(
        "class_id", "threshold_pct", "class_name", "boxes", "passes"
    )
