"""Read the sales CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, nullif, when
from pyspark.sql.types import StructType

from sightlake.operators.sales import SALES_TYPES
from sightlake.schema import MissingColumnsError
from sightlake.sources.csv_files import CsvFiles

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double", "date")


def read_sales(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the CSV by header, taking types from ``schema`` or inferring them with an extra scan.

    Only empty strings are treated as null. With multiple files, only their common columns are read.
    Raises ``MissingColumnsError`` unless those include the report columns in upper case.
    """
    files = CsvFiles.read(spark, path)
    headers = (
        row.header
        for row in files.headers.select("header").distinct().toLocalIterator()
    )
    column_names = list(dict.fromkeys(next(headers, [])))
    for header in headers:
        column_names = [name for name in column_names if name in header]
    if missing := {name.upper() for name in SALES_TYPES}.difference(column_names):
        raise MissingColumnsError(missing)
    # An extra column that differs from a report column only in case would be ambiguous to Spark.
    column_names = [
        name
        for name in column_names
        if name.isupper() or name.lower() not in SALES_TYPES
    ]

    raw_df = files.columns(column_names)
    string_columns = [nullif(raw_df[i], lit("")) for i in range(len(column_names))]
    if schema is None:
        types = _infer_column_types(raw_df, string_columns)
    else:
        declared_types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        types = [declared_types.get(name, "string") for name in column_names]
    return raw_df.select(
        *(column.try_cast(dtype) for column, dtype in zip(string_columns, types))
    ).toDF(*column_names)


def select_report_columns(sales: DataFrame) -> DataFrame:
    """Select the report columns, renamed to lower case and cast to their expected types."""
    # Order numbers are only counted, so they may be of any type.
    types = {**SALES_TYPES, "ordernumber": "string"}
    return sales.selectExpr(
        *(f"try_cast({c.upper()} AS {types[c]}) AS {c}" for c in types)
    )


def _infer_column_types(df: DataFrame, string_columns: list[Column]) -> list[str]:
    def infer_narrowest_type(column: Column) -> Column:
        candidates = (
            when(count(column.try_cast(dtype)) == count(column), dtype)
            for dtype in _INFERRED_TYPES
        )
        return coalesce(when(count(column) == 0, "string"), *candidates, lit("string"))

    return list(df.agg(*map(infer_narrowest_type, string_columns)).first())
