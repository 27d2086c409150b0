"""Cast, deduplicate and validate staged detections.

Cleaning has three stages, and their order affects the result: drop rows with null keys, keep the
first occurrence of each id, then apply the quality rules. An id is therefore dropped if its first
occurrence is invalid, even when a later duplicate is valid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightlake.functions import parsing, timing
from sightlake.functions.expressions import (
    with_sql_columns,
    with_wide_sql_columns,
    aggregate_by,
)
from sightlake.functions.geometry import HAS_AREA
from sightlake.operators.groups import keep_first
from sightlake.schema import (
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    SOURCE_COLUMNS,
    STORED_COLUMNS,
    WINDOW_SECONDS,
    require_columns,
)

HAS_KEYS = "(" + " AND ".join(f"{name} IS NOT NULL" for name in KEY_COLUMNS) + ")"

# Predicates that a typed row must satisfy, keyed by the name used to report violations.
QUALITY_RULES = {
    "confidence": "(confidence >= 0 AND confidence <= 1)",
    "size": "(width > 0 AND height > 0)",
    "corners": HAS_AREA,
}
IS_VALID = "(" + " AND ".join(QUALITY_RULES.values()) + ")"

BATCH_KEY = (*SOURCE_COLUMNS, "batch_window_start")

# Aggregates over ``deduplicate_with_counts`` output. A row counts at the first stage that drops it.
_ALL_ROWS = "coalesce(sum(copies), 0)"
_VALID_ROWS = "count_if(is_valid)"
DROP_COUNTS = {
    "null_key_rows": "coalesce(sum(IF(detection_id IS NULL, copies, 0)), 0)",
    "duplicate_rows": "coalesce(sum(IF(detection_id IS NULL, 0, copies - 1)), 0)",
    "failed_rule_rows": "count_if(detection_id IS NOT NULL AND NOT is_valid)",
}

# Aggregates over ``flag_new_records`` output.
LOAD_COUNTS = {
    "rows_read": _ALL_ROWS,
    "rows_valid": _VALID_ROWS,
    "rows_skipped": "count_if(is_valid AND NOT is_new)",
    "rows_new": "count_if(is_new)",
}

_COERCERS_BY_TYPE = {
    "string": lambda name: parsing.parse_string(f"string({name})"),
    "boolean": lambda name: parsing.parse_boolean(f"string({name})"),
    "int": parsing.int_or_zero,
    "bigint": lambda name: f"bigint({parsing.int_or_zero(name)})",
    "double": parsing.double_or_zero,
}


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast the 33 record columns to their schema types, using defaults for unparseable values.

    Other columns pass through. Record columns need not be strings; numeric ones are not reparsed.
    """
    require_columns(df.columns, RECORD_COLUMNS)
    input_types = dict(df.dtypes)
    parse_exprs = {
        name: parsing.parse_double(name)
        for name in NUMERIC_COLUMNS
        if input_types[name] == "string"
    }
    cast_exprs = {
        name: _COERCERS_BY_TYPE[dtype](name) for name, dtype in RECORD_TYPES.items()
    }
    return with_wide_sql_columns(with_sql_columns(df, **parse_exprs), **cast_exprs)


def with_windows(
    typed_df: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add the start and end of each row's tumbling window of media time."""
    with_start_df = with_sql_columns(
        typed_df, batch_window_start=timing.window_start(length=window_seconds)
    )
    return with_sql_columns(
        with_start_df, batch_window_end=f"batch_window_start + {window_seconds}"
    )


def clean_detections(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Clean staging rows into the 35 stored columns, using a single shuffle.

    The ``order_by`` columns determine the first occurrence of each id. If ``partition_by`` is given,
    each group is cleaned independently and those columns are appended after the stored columns.
    """
    # Rows with null keys sort last and are dropped after deduplication. With an earlier filter, Spark
    # would push the predicate down and evaluate the expressions behind the keys twice.
    typed_df = with_sql_columns(coerce_types(df), _keyless=f"NOT {HAS_KEYS}")
    deduped_df = keep_first(
        typed_df, ["detection_id", *partition_by], ["_keyless", *order_by]
    )
    valid_df = deduped_df.filter(f"NOT _keyless AND {IS_VALID}")
    return with_windows(valid_df, window_seconds).selectExpr(
        *STORED_COLUMNS, *partition_by
    )


def deduplicate_with_counts(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per id, valid or not, with its occurrence count.

    ``copies`` counts the id's rows. ``is_valid`` and the stored ``columns`` come from its first
    occurrence. All rows with null keys are counted under the null id, which is never valid.
    """
    typed_df = with_sql_columns(
        with_windows(coerce_types(df)),
        detection_id=f"IF({HAS_KEYS}, detection_id, NULL)",
        is_valid=f"{HAS_KEYS} AND {IS_VALID}",
    )
    value_cols = ["is_valid", *(name for name in columns if name != "detection_id")]
    return aggregate_by(
        typed_df,
        ["detection_id"],
        copies="count(*)",
        earliest=f"min_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))",
    ).select("detection_id", "copies", "earliest.*")


def flag_new_records(deduped_df: DataFrame, loaded_ids_df: DataFrame) -> DataFrame:
    """Add ``is_new`` to ``deduplicate_with_counts`` output: true for valid rows with ids not yet loaded."""
    distinct_ids_df = aggregate_by(loaded_ids_df, ["detection_id"], _noted="true")
    joined_df = deduped_df.join(distinct_ids_df, "detection_id", "left")
    return with_sql_columns(joined_df, is_new="is_valid AND _noted IS NULL").drop(
        "_noted"
    )


def filter_new_records(cleaned_df: DataFrame, loaded_ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is not yet loaded. Loaded ids are deduplicated before the shuffle."""
    return cleaned_df.join(
        loaded_ids_df.select("detection_id").distinct(), "detection_id", "anti"
    )


def cleaning_funnel(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return a single-row summary of how many rows each cleaning stage drops."""
    deduped_df = deduplicate_with_counts(df, order_by)
    return aggregate_by(
        deduped_df, [], initial_rows=_ALL_ROWS, **DROP_COUNTS, valid_rows=_VALID_ROWS
    )


def load_summary(
    df: DataFrame, order_by: Sequence[str], loaded_ids_df: DataFrame
) -> DataFrame:
    """Return a single-row summary of row and batch counts for a dry run of the load."""
    flagged_df = flag_new_records(
        deduplicate_with_counts(df, order_by, BATCH_KEY), loaded_ids_df
    )
    batch_count_sql = (
        f"count(DISTINCT IF(is_new, struct({', '.join(BATCH_KEY)}), NULL))"
    )
    return aggregate_by(flagged_df, [], **LOAD_COUNTS, batches=batch_count_sql)
