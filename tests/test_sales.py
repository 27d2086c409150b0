"""Tests for the sales reporting job."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from sightlake.operators import sales
from sightlake.plans.sales import REPORTS, write_sales_reports
from sightlake.schema import MissingColumnsError, to_ddl
from tests.support.rows import make_df

SALES_CSV = """\
ORDERNUMBER,SALES,STATUS,PRODUCTLINE,COUNTRY,YEAR_ID,DEALSIZE,REMARK
1,0.1,Shipped,"Kites, ""large"" ",NA,2024,Small,"two
lines"
1,0.2,Shipped,"Kites, ""large"" ",NA,2024,Small,
,1.005,Shipped,,"",,Large,
2,9,shipped,Kites,Peru,2024,Small,
3,-4,Shipped,Kites,Peru,2024,Small,
"""


def test_reports_are_single_sorted_files_overwritten_on_rerun(spark, tmp_path, caplog):
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    caplog.set_level("INFO", "sightlake")
    for _ in range(2):
        reports = write_sales_reports(
            spark, str(tmp_path / "sales.csv"), str(tmp_path / "out")
        )
    assert {name: report.collect() for name, report in reports.items()} == {
        "sales_by_product": [(None, 1.01, 1.01, 0), ('Kites, "large" ', 0.3, 0.15, 2)],
        "sales_by_country_year": [(None, None, 1.01, 0), ("NA", 2024, 0.3, 2)],
        "sales_by_dealsize": [("Large", 1.01, 0, 1.01), ("Small", 0.3, 2, 0.15)],
    }
    assert (
        "Read 5 sales rows: 3 kept, 2 removed" in caplog.text
        and "SALES: double" in caplog.text
    )
    for name in REPORTS:
        [file] = (tmp_path / "out" / name).glob("*.parquet")
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_missing_columns_fail_before_writing(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        SALES_CSV.replace("SALES,STATUS", "sales,STATE")
    )
    with pytest.raises(MissingColumnsError, match="SALES, STATUS"):
        write_sales_reports(spark, str(tmp_path / "sales.csv"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def collect_sales_totals(spark, *amounts):
    rows = [{"sales": amount, "status": "Shipped"} for amount in amounts]
    return sales.by_dealsize(
        sales.compute_line_metrics(make_df(spark, rows, to_ddl(sales.SALES_TYPES)))
    ).collect()


def test_large_amounts_are_summed_exactly_in_any_order(spark):
    amounts = [2.0**60, *[1e15 + 100] * 7]
    exact_total = sum(Decimal(f"{amount:.17e}") for amount in amounts)
    expected = [(None, float(exact_total), 0, float(exact_total / 8))]
    assert (
        collect_sales_totals(spark, *amounts)
        == collect_sales_totals(spark, *amounts[::-1])
        == expected
    )


@pytest.mark.parametrize("amounts", [(1e300,), (9e25, 9e25)])
def test_decimal_overflow_raises_with_ansi_disabled(spark, configured, amounts):
    configured({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match="cannot be added exactly"):
        collect_sales_totals(spark, *amounts)
