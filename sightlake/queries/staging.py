"""Queries that validate, clean and profile ``staging_rows`` and ``staging_files``."""

from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.parsing import NULL_MARKERS, TRUE_VALUES
from sightlake.operators import cleaning, quality, sketches, staging_files
from sightlake.schema import KEY_COLUMNS, RECORD_COLUMNS, RECORD_TYPES, STORED_COLUMNS
from sightlake.sources.staging import read_station_files
from sightlake.sources.tables import read_table

LINE_ORDER = ("line_id",)

_HAS_KEYS_SQL = " AND ".join(f"{name} IS NOT NULL" for name in KEY_COLUMNS)
_IS_VALID_SQL = """(
    confidence BETWEEN 0 AND 1 AND width > 0 AND height > 0 AND x_max > x_min AND y_max > y_min
)"""


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_rows")


def text_sql(column: str) -> str:
    """Build a SQL expression that converts a string column's null markers to NULL."""
    return f"CASE WHEN {column} NOT IN {NULL_MARKERS} THEN {column} END"


def _number_sql(column: str) -> str:
    trimmed = (
        f"trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    )
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def _coerced_sql(column: str, kind: str) -> str:
    if kind == "string":
        return text_sql(column)
    if kind == "boolean":
        return f"(lower({column}) IN {TRUE_VALUES}) IS TRUE"
    if kind == "double":
        return f"coalesce({_number_sql(column)}, 0)"
    return f"coalesce(TRY_CAST(trunc({_number_sql(column)}) AS INT), 0)::{kind}"


def cleaned_sql(typed_sql: str, partition_by: str = "") -> str:
    """Build SQL that deduplicates typed rows in ``line_id`` order, then validates them.

    If ``partition_by`` is given, rows are deduplicated separately for each of its values.
    """
    partition_suffix = f", {partition_by}" if partition_by else ""
    return f"""
    SELECT {", ".join(RECORD_COLUMNS)},
        IF(source_type <> 'image' AND tens BETWEEN -2147483648 AND 2147483637, tens, 0)::INT
            AS batch_window_start,
        batch_window_start + 10 AS batch_window_end{partition_suffix}
    FROM (
        SELECT *, floor(timestamp_sec / 10) * 10 AS tens
        FROM ({typed_sql})
        WHERE {_HAS_KEYS_SQL}
        QUALIFY line_id = min(line_id) OVER (PARTITION BY detection_id{partition_suffix})
    )
    WHERE {_IS_VALID_SQL}
    """


def validate_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality validation result for each submitted CSV file."""
    return staging_files.validate_files(read_table(spark, data_dir, "staging_files"))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which submitted files a load would reject and the required columns each is missing."""
    return staging_files.check_columns(read_table(spark, data_dir, "staging_files"))


def staging_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all accepted staging files, parsing each with its own header."""
    return read_station_files(read_table(spark, data_dir, "staging_files"))


def coerce_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every staging row to the record schema, using defaults for unparseable values."""
    return cleaning.coerce_types(_rows(spark, data_dir)).selectExpr(
        "line_id", *RECORD_COLUMNS
    )


TYPED_STAGING_SQL = f"""
SELECT line_id,
    {", ".join(f"{_coerced_sql(name, dtype)} AS {name}" for name, dtype in RECORD_TYPES.items())}
FROM staging_rows
"""


def clean_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, deduplicate and validate staged detections, and assign their 10-second windows.

    The first occurrence of each detection is kept, provided it is valid.
    """
    return cleaning.clean_detections(_rows(spark, data_dir), LINE_ORDER)


CLEAN_DETECTIONS_SQL = cleaned_sql(TYPED_STAGING_SQL)


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned detections not yet in the ledger, which the next load would add."""
    loaded_ids_df = read_table(spark, data_dir, "loaded_ids")
    return cleaning.filter_new_records(clean_detections(spark, data_dir), loaded_ids_df)


NEW_RECORDS_SQL = f"""
SELECT * FROM ({CLEAN_DETECTIONS_SQL}) ANTI JOIN loaded_ids USING (detection_id)
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows rejected by cleaning, with reasons, for correction and resubmission."""
    return quality.find_rejected_rows(_rows(spark, data_dir))


REJECTED_ROWS_SQL = f"""
WITH judged AS (
    SELECT line_id,
        min(line_id) FILTER ({_HAS_KEYS_SQL}) OVER (PARTITION BY detection_id) AS first_line,
        CASE
            WHEN NOT ({_HAS_KEYS_SQL}) THEN 'null_key'
            WHEN line_id <> first_line THEN 'duplicate'
            WHEN confidence NOT BETWEEN 0 AND 1 THEN 'confidence'
            WHEN width <= 0 OR height <= 0 THEN 'size'
            WHEN x_max <= x_min OR y_max <= y_min THEN 'corners'
        END AS reason
    FROM ({TYPED_STAGING_SQL})
)
SELECT line_id, run_no, detection_id, source_id, reason,
    CASE WHEN reason = 'duplicate' THEN first_line END AS first_line_id
FROM judged JOIN staging_rows USING (line_id)
WHERE reason IS NOT NULL
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows removed by each cleaning step."""
    return cleaning.cleaning_funnel(_rows(spark, data_dir), LINE_ORDER)


CLEANING_FUNNEL_SQL = f"""
SELECT count(*) AS initial_rows,
    count(*) FILTER (reason = 'null_key') AS null_key_rows,
    count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
    count(*) FILTER (reason IN ('confidence', 'size', 'corners')) AS failed_rule_rows,
    count(*) FILTER (reason IS NULL) AS valid_rows
FROM staging_rows LEFT JOIN ({REJECTED_ROWS_SQL}) USING (line_id)
"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dry-run load counts: rows read, valid, skipped and new, and batches to load."""
    loaded_ids_df = read_table(spark, data_dir, "loaded_ids")
    return cleaning.load_summary(_rows(spark, data_dir), LINE_ORDER, loaded_ids_df)


LOAD_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM staging_rows) AS rows_read, count(*) AS rows_valid,
    count(*) FILTER (noted) AS rows_skipped, count(*) FILTER (NOT noted) AS rows_new,
    count(DISTINCT (source_type, source_id, batch_window_start)) FILTER (NOT noted) AS batches
FROM (SELECT *, detection_id IN (FROM loaded_ids) AS noted FROM ({CLEAN_DETECTIONS_SQL}))
"""


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric column that type coercion silently zeroes or truncates."""
    return quality.count_coercion_losses(_rows(spark, data_dir))


_NUMERIC_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {dtype != 'double'} AS whole, {name} AS raw FROM staging_rows"
    for name, dtype in RECORD_TYPES.items()
    if dtype in ("int", "bigint", "double")
)
COERCION_LOSSES_SQL = f"""
SELECT column_name,
    count(*) FILTER (missing) AS missing_values,
    count(*) FILTER (NOT missing AND kept IS NULL) AS unreadable_values,
    count(*) FILTER (kept <> number) AS truncated_values,
    count(*) FILTER (kept = number) AS intact_values
FROM (
    SELECT column_name, {text_sql("raw")} IS NULL AS missing, {_number_sql("raw")} AS number,
        IF(whole, TRY_CAST(trunc(number) AS INT), number) AS kept
    FROM ({_NUMERIC_VALUES_SQL})
)
GROUP BY column_name
"""


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs in staging and whether their rows conflict.

    An ID is flagged as lost when deduplication keeps an invalid first row over a later valid one.
    """
    return quality.find_duplicate_id_conflicts(_rows(spark, data_dir))


_CONTENT_COLUMNS_SQL = ", ".join(
    name for name in RECORD_COLUMNS if name != "ingestion_date"
)
ID_CONFLICTS_SQL = f"""
SELECT detection_id, count(*) AS copies, count(DISTINCT ({_CONTENT_COLUMNS_SQL})) AS versions,
    min(line_id) AS first_line_id, count(*) FILTER ({_IS_VALID_SQL}) AS valid_copies,
    (min(line_id) FILTER ({_IS_VALID_SQL}) > min(line_id)) IS TRUE AS lost
FROM ({TYPED_STAGING_SQL})
WHERE {_HAS_KEYS_SQL}
GROUP BY detection_id
HAVING copies > 1
"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IDs by their presence in cleaned staging, the ledger, and the stage and final tables."""
    return quality.reconcile_ids(
        staging=clean_detections(spark, data_dir),
        ledger=read_table(spark, data_dir, "loaded_ids"),
        stage=read_table(spark, data_dir, "stage_objects"),
        final=read_table(spark, data_dir, "final_objects"),
    )


RECONCILIATION_SQL = f"""
WITH staging AS (SELECT detection_id FROM ({CLEAN_DETECTIONS_SQL})),
    stage AS (SELECT detection_id FROM stage_objects),
    stored AS (SELECT detection_id FROM final_objects)
SELECT in_staging, in_ledger, in_stage, in_final, count(*) AS ids, min(detection_id) AS first_id
FROM (
    SELECT detection_id,
        detection_id IN (FROM staging) AS in_staging,
        detection_id IN (FROM loaded_ids) AS in_ledger,
        detection_id IN (FROM stage) AS in_stage,
        detection_id IN (FROM stored) AS in_final
    FROM (FROM staging UNION FROM loaded_ids UNION FROM stage UNION FROM stored)
)
GROUP BY ALL
"""


def blocked_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find newer, changed detections that cannot reach the final table.

    Loads skip these rows because their IDs are already in the ledger.
    """
    return quality.find_blocked_corrections(
        clean_detections(spark, data_dir),
        read_table(spark, data_dir, "loaded_ids"),
        read_table(spark, data_dir, "final_objects"),
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN staged.{name} IS DISTINCT FROM stored.{name} THEN '{name}' END"
    for name in STORED_COLUMNS
    if name != "ingestion_date"
)
BLOCKED_CORRECTIONS_SQL = f"""
SELECT detection_id, staged.source_id, stored.ingestion_date AS stored_date,
    staged.ingestion_date AS staged_date, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed_columns
FROM ({CLEAN_DETECTIONS_SQL}) staged JOIN final_objects stored USING (detection_id)
WHERE detection_id IN (FROM loaded_ids)
    AND staged_date > coalesce(stored_date, '') AND changed_columns <> ''
"""


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct detection and source counts per delivery and overall."""
    return sketches.profile_deliveries(_rows(spark, data_dir))


def frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that account for at least 1% of staging rows, such as a camera left running."""
    return sketches.find_frequent_sources(_rows(spark, data_dir))
