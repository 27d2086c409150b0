"""Run metrics: counts of staged rows, loaded rows and media files.

Staging data is not cleaned here. Duplicates are counted, nulls are treated as empty strings, and
null markers are treated as literal strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from sightlake.functions.expressions import quote, quote_all, aggregate_by
from sightlake.operators.groups import add_row_numbers
from sightlake.runtime import materialize

# The report's label for empty strings, and the maximum number of source ids it lists.
EMPTY_LABEL = "SIN_VALOR"
MAX_LISTED_SOURCES = 30

SUMMARY_LABELS = ("staging_rows", "sources", "stage_rows", "images", "videos")

COUNTED_COLUMNS = ("source_type", "class_name", "source_id")


def value_counts(staging_rows: DataFrame) -> DataFrame:
    """Count rows per source type, class and source, as ``section``, ``value`` and ``total``."""
    stack_args = ", ".join(
        f"'{name}', coalesce({name}, '')" for name in COUNTED_COLUMNS
    )
    unpivoted = staging_rows.selectExpr(
        f"stack({len(COUNTED_COLUMNS)}, {stack_args}) AS (section, value)"
    )
    return aggregate_by(unpivoted, ["section", "value"], total="count(*)")


def compute_run_metrics(
    staging_rows: DataFrame, stage_rows: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Build numbered report lines: a summary, counts by source type and class, and a source list."""
    counts = materialize(value_counts(staging_rows))
    sources = counts.filter("section = 'source_id' AND value <> ''")

    partial_counts = (
        counts.filter("section = 'source_type'")
        .selectExpr("'staging_rows' AS label", "total")
        .union(sources.selectExpr("'sources'", "1L"))
        .union(stage_rows.selectExpr("'stage_rows'", "1L"))
        .union(inventory.selectExpr("concat(source_type, 's')", "files"))
    )
    total_exprs = (
        f"coalesce(sum(IF(label = '{label}', total, 0)), 0)" for label in SUMMARY_LABELS
    )
    summary = (
        aggregate_by(partial_counts, [], totals=f"array({', '.join(total_exprs)})")
        .select(posexplode("totals"))
        .selectExpr(
            "'summary' AS section",
            "pos + 1 AS line_no",
            f"array({quote_all(SUMMARY_LABELS)})[pos] AS label",
            "col AS total",
        )
    )
    ranked_counts = add_row_numbers(
        counts.filter("section <> 'source_id'"),
        ["section"],
        ["-total", "value"],
        "place",
    )
    label_expr = f"IF(value = '', {quote(EMPTY_LABEL)}, value)"
    rankings = ranked_counts.selectExpr(
        "section", "int(place + 1)", label_expr, "total"
    )
    first_sources = sources.orderBy("value").limit(MAX_LISTED_SOURCES)
    source_listing = first_sources.selectExpr(
        "section",
        "row_number() OVER (PARTITION BY section ORDER BY value)",
        "value",
        "NULL",
    )
    return summary.union(rankings).union(source_listing)
