"""Sales job: build three Parquet reports from one CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sightlake.operators import sales
from sightlake.runtime import scratch_tables
from sightlake.sources import filesystem
from sightlake.sources.sales import read_sales, select_report_columns

log = logging.getLogger(__name__)

REPORTS = {
    "sales_by_product": sales.by_product,
    "sales_by_country_year": sales.by_country_year,
    "sales_by_dealsize": sales.by_dealsize,
}


def write_sales_reports(
    spark: SparkSession, input_path: str, output_folder: str, schema: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite the three reports under ``output_folder``, one file each, and return the saved data.

    A single scan pre-aggregates sales by all report keys; the counts and reports reuse that result.
    """
    raw_sales = read_sales(spark, input_path, schema)
    log.info(
        "%s%s", raw_sales.schema.treeString(), "\n".join(map(str, raw_sales.take(5)))
    )
    for name in REPORTS:
        filesystem.check_replaceable(spark, f"{output_folder}/{name}", "part-*.parquet")

    saved_reports = {}
    with scratch_tables(spark, "sales") as materialize:
        metrics = materialize(
            sales.preaggregate_metrics(
                sales.compute_line_metrics(select_report_columns(raw_sales))
            )
        )
        log.info(
            "Read %d sales rows: %d kept, %d removed",
            *sales.filter_counts(metrics).first(),
        )
        for name, build_report in REPORTS.items():
            report, path = build_report(metrics), f"{output_folder}/{name}"
            report.coalesce(1).write.parquet(
                path, mode="overwrite", compression="snappy"
            )
            saved_reports[name] = spark.read.schema(report.schema).parquet(path)
    return saved_reports
