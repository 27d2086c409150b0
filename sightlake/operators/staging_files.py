"""Validate and parse a DataFrame of staging CSV files, each with its own header.

The input has one row per file: ``file_path`` and ``content``, which is null when an expected file
is missing. None of these operations triggers a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from sightlake.functions import csv_text
from sightlake.functions.expressions import (
    with_sql_columns,
    with_wide_sql_columns,
    quote_all,
)
from sightlake.functions.parsing import parse_string
from sightlake.schema import RECORD_COLUMNS

# Columns a staging file must have to pass the quality gate.
REQUIRED_COLUMNS = ("detection_id", "source_id", "class_name", "confidence")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's quality gate result, with a record count for files that pass."""
    with_missing = with_sql_columns(
        _with_header(files),
        missing=f"IF(header_line = '', NULL, {_missing_columns_expr(REQUIRED_COLUMNS)})",
    )
    row_count_expr = (
        f"IF(size(missing) = 0, size({csv_text.records('content')}) - 1L, NULL)"
    )
    return evaluate_quality_gate(
        with_sql_columns(
            with_missing, present="content IS NOT NULL", data_rows=row_count_expr
        )
    )


def evaluate_quality_gate(file_stats: DataFrame) -> DataFrame:
    """Evaluate each file from its ``present`` flag, ``missing`` columns and ``data_rows`` count.

    ``missing`` is null for a file without a header.
    """
    verdict_expr = """CASE
        WHEN NOT present THEN 'no_file'
        WHEN missing IS NULL THEN 'no_header'
        WHEN size(missing) > 0 THEN 'missing_columns'
        WHEN data_rows = 0 THEN 'no_rows'
        ELSE 'ok'
    END"""
    return with_sql_columns(file_stats, verdict=verdict_expr).selectExpr(
        "file_path",
        "verdict",
        "IF(verdict = 'missing_columns', array_join(missing, ','), NULL) AS missing_columns",
        "IF(verdict = 'ok', data_rows, NULL) AS data_rows",
    )


def check_columns(files: DataFrame) -> DataFrame:
    """Check that each file's header has all the record columns, and list any that are missing."""
    return with_sql_columns(
        _with_header(files), missing=_missing_columns_expr(RECORD_COLUMNS)
    ).selectExpr(
        "file_path",
        "size(missing) = 0 AS accepted",
        "size(missing) AS missing_count",
        "array_join(missing, ',') AS missing_columns",
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse accepted files into string columns matched by header name, numbering records from 1.

    Duplicate header names resolve to the first occurrence. Missing trailing fields and null markers
    become null.
    """
    column_names_expr = f"array({quote_all(RECORD_COLUMNS)})"
    field_indexes_expr = (
        f"transform({column_names_expr}, name -> int(array_position(header, name)) - 1)"
    )
    accepted_records_expr = (
        f"IF(array_contains(places, -1), NULL, {csv_text.records('content')})"
    )
    records = with_sql_columns(
        _with_header(files), places=field_indexes_expr
    ).selectExpr(
        "file_path",
        "places",
        f"posexplode({accepted_records_expr}) AS (record_no, record)",
    )
    with_fields = with_sql_columns(
        records.filter("record_no > 0"), fields=csv_text.split_fields("record")
    )
    column_exprs = {
        name: parse_string(f"get(fields, places[{i}])")
        for i, name in enumerate(RECORD_COLUMNS)
    }
    parsed_records = with_wide_sql_columns(
        with_fields, record_no="bigint(record_no)", **column_exprs
    )
    return parsed_records.selectExpr("file_path", "record_no", *RECORD_COLUMNS)


def _with_header(files: DataFrame) -> DataFrame:
    with_header_line = with_sql_columns(
        files, header_line=csv_text.first_record("coalesce(content, '')")
    )
    return with_sql_columns(
        with_header_line, header=csv_text.split_fields("header_line")
    )


def _missing_columns_expr(required_columns: Iterable[str]) -> str:
    return f"array_except(array({quote_all(sorted(required_columns))}), header)"
