"""Predefined queries over a folder of Parquet tables, exposed as functions of ``(spark, data_dir)``.

The data folder is never modified. Queries that run a job use a new warehouse in the shared scratch
folder, so they act as an isolated test run of that job on real tables.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB
equivalent, over views named after the tables. The tests compare each query against this reference.
"""
