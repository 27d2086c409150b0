"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from sightlake.runtime import Materializer


def find_connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has long columns ``a`` and ``b``. Roots have no output row of their own. Edges are
    directed from a node to a smaller parent. Each iteration points a node at its grandparent and
    connects its other parents to its smallest one, halving paths until every component is a star.
    Both sides of each join are materialized, which truncates the lineage and lets Spark split the
    skewed partition of a very large star.
    """
    edges = materialize(
        _canonicalize_edges(input_edges, col("a"), col("b"), moved=lit(True))
    )
    while not edges.filter("moved").isEmpty():
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = col("parent") == col("lowest")
        src = when(is_min_parent, col("node")).otherwise(col("lowest"))
        moved = ~is_min_parent | col("above").isNotNull()
        edges = materialize(
            _canonicalize_edges(joined, src, coalesce("above", "parent"), moved)
        )
    return edges.select("node", col("parent").alias("root"))


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    return (
        edges.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .agg(F.max(moved).alias("moved"))
    )
