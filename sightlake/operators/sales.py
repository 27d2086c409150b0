"""Reports on shipped sales. Amounts are summed as decimals, so row order cannot affect totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from sightlake.functions.expressions import aggregate_by
from sightlake.functions.numbers import is_finite

# Required input columns and their types.
SALES_TYPES = {
    "sales": "double",
    "status": "string",
    "productline": "string",
    "ordernumber": "bigint",
    "country": "string",
    "year_id": "int",
    "dealsize": "string",
}

IS_SHIPPED = f"(status = 'Shipped' AND sales > 0 AND {is_finite('sales')})"

# Decimal overflow in an amount or a total raises an error regardless of the session's ANSI mode.
_OVERFLOW_ERROR = "raise_error('Sales of 1e26 or more cannot be added exactly')"
_AMOUNT = f"coalesce(try_cast(IF({IS_SHIPPED}, sales, 0D) AS decimal(38, 12)), {_OVERFLOW_ERROR})"
_SUM = f"coalesce(try_sum(amount), {_OVERFLOW_ERROR})"

_TOTAL = f"double(round({_SUM}, 2))"
# Subtracting the remainder makes the quotient exact at three decimals, avoiding double rounding.
_TRUNCATED_SUM = f"floor({_SUM}, 3)"
_MEAN = f"double(round(({_TRUNCATED_SUM} - {_TRUNCATED_SUM} % (sum(lines) * 0.001)) / sum(lines), 2))"
_ORDER_COUNT = "sum(orders)"


def compute_line_metrics(order_lines: DataFrame) -> DataFrame:
    """Project each order line to the report keys, a ``shipped`` flag and additive metrics.

    Nulls and empty strings are grouped together. ``orders`` counts lines with an order number, not
    distinct orders.
    """
    return order_lines.selectExpr(
        f"{IS_SHIPPED} AS shipped",
        *(
            f"nullif({name}, '') AS {name}"
            for name in ("productline", "country", "dealsize")
        ),
        "year_id",
        f"{_AMOUNT} AS amount",
        "1L AS lines",
        "bigint(ordernumber IS NOT NULL) AS orders",
    )


def preaggregate_metrics(figures: DataFrame) -> DataFrame:
    """Aggregate ``compute_line_metrics`` output by all report keys so the reports share one scan."""
    keys = ["shipped", "productline", "country", "dealsize", "year_id"]
    return aggregate_by(
        figures, keys, amount=_SUM, lines="sum(lines)", orders=_ORDER_COUNT
    )


def filter_counts(figures: DataFrame) -> DataFrame:
    """Return one row counting the lines read, kept and removed by the shipped-sales filter."""
    return aggregate_by(
        figures,
        [],
        rows_read="coalesce(sum(lines), 0)",
        rows_kept="coalesce(sum(IF(shipped, lines, 0)), 0)",
        rows_removed="coalesce(sum(IF(shipped, 0, lines)), 0)",
    )


def by_product(figures: DataFrame) -> DataFrame:
    """Aggregate shipped sales by product line, sorted by total descending."""
    agg_exprs = {
        "total_sales": _TOTAL,
        "avg_sales": _MEAN,
        "total_orders": _ORDER_COUNT,
    }
    totals = aggregate_by(figures.filter("shipped"), ["productline"], **agg_exprs)
    return totals.orderBy(desc("total_sales"), "productline")


def country_year_totals(figures: DataFrame) -> DataFrame:
    """Aggregate shipped sales by country and year, without sorting."""
    agg_exprs = {"total_sales": _TOTAL, "total_orders": _ORDER_COUNT}
    return aggregate_by(figures.filter("shipped"), ["country", "year_id"], **agg_exprs)


def by_country_year(figures: DataFrame) -> DataFrame:
    """Return ``country_year_totals`` sorted by year, then by total descending."""
    return country_year_totals(figures).orderBy(
        "year_id", desc("total_sales"), "country"
    )


def by_dealsize(figures: DataFrame) -> DataFrame:
    """Aggregate shipped sales by stored deal size, sorted by total descending."""
    agg_exprs = {
        "total_sales": _TOTAL,
        "total_orders": _ORDER_COUNT,
        "avg_sales": _MEAN,
    }
    totals = aggregate_by(figures.filter("shipped"), ["dealsize"], **agg_exprs)
    return totals.orderBy(desc("total_sales"), "dealsize")
