"""Queries over ``order_lines``."""

from pyspark.sql import DataFrame, SparkSession

from sightlake.operators import sales
from sightlake.sources.tables import read_table

_IS_SHIPPED_SQL = "status = 'Shipped' AND isfinite(sales) AND sales > 0"


def _read_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.compute_line_metrics(read_table(spark, data_dir, "order_lines"))


def _totals_sql(group_keys: str) -> str:
    return f"""(
    SELECT *, round(amount, 2)::DOUBLE AS total_sales,
        ((amount * 1000000000)::HUGEINT // lines + 5000000) // 10000000 / 100 AS avg_sales
    FROM (
        SELECT {group_keys}, sum(sales::VARCHAR::DECIMAL(24, 9)) AS amount, count(*) AS lines,
            count(ordernumber) AS total_orders
        FROM order_lines
        WHERE {_IS_SHIPPED_SQL}
        GROUP BY ALL
    )
    )"""


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean shipped sales per product line."""
    return sales.by_product(_read_line_metrics(spark, data_dir))


SALES_BY_PRODUCT_SQL = f"""
SELECT productline, total_sales, avg_sales, total_orders
FROM {_totals_sql("nullif(productline, '') AS productline")}
"""


def sales_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total shipped sales per country and year."""
    return sales.by_country_year(_read_line_metrics(spark, data_dir))


SALES_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year_id, total_sales, total_orders
FROM {_totals_sql("nullif(country, '') AS country, year_id")}
"""


def sales_by_dealsize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean shipped sales per deal size."""
    return sales.by_dealsize(_read_line_metrics(spark, data_dir))


SALES_BY_DEALSIZE_SQL = f"""
SELECT dealsize, total_sales, total_orders, avg_sales
FROM {_totals_sql("nullif(dealsize, '') AS dealsize")}
"""


def sales_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines read, kept and removed by the shipped-sales filter."""
    return sales.filter_counts(_read_line_metrics(spark, data_dir))


SALES_FILTER_COUNTS_SQL = f"""
SELECT count(*) AS rows_read, count(*) FILTER ({_IS_SHIPPED_SQL}) AS rows_kept,
    rows_read - rows_kept AS rows_removed
FROM order_lines
"""
