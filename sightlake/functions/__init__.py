"""Scalar functions for detection records, implemented as native Spark SQL expressions.

Each function takes column names or SQL expressions and returns an SQL expression for use with
``selectExpr``, ``where`` or ``F.expr``. Building a record takes hundreds of operations, and an SQL
string needs one JVM call, whereas ``Column`` objects need several per operation. No expression
raises on invalid data, regardless of ANSI mode.
"""
