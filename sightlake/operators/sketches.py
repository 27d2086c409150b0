"""Approximate statistics from fixed-size sketches. Only sketches are shuffled, never raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightlake.functions.expressions import aggregate_by

PERCENTILES = (5, 25, 50, 75, 95)

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Approximate percentiles have a relative rank error of at most 1/2000.
_PERCENTILE_ACCURACY = 2_000


def profile_deliveries(staging_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and sources, per delivery and overall.

    The overall row merges the per-delivery HyperLogLog sketches, so the table is scanned once.
    """
    sketches = aggregate_by(
        staging_rows,
        ["run_no"],
        lines="count(*)",
        ids=f"hll_sketch_agg(nullif(detection_id, ''), {_HLL_PRECISION})",
        sources=f"hll_sketch_agg(nullif(source_id, ''), {_HLL_PRECISION})",
    )
    overall = aggregate_by(
        sketches,
        [],
        lines="coalesce(sum(lines), 0)",
        ids="hll_union_agg(ids)",
        sources="hll_union_agg(sources)",
        scope="'all'",
    )
    all_sketches = sketches.selectExpr("*", "'run' AS scope").unionByName(overall, True)
    return all_sketches.selectExpr(
        "scope",
        "run_no",
        "lines AS total_rows",
        "hll_sketch_estimate(ids) AS approx_ids",
        "hll_sketch_estimate(sources) AS approx_sources",
    )


def class_quantiles(
    detections: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate confidence and box area percentiles per class. Each estimate is an observed value."""
    fractions_expr = f"array({', '.join(f'{pct}D / 100' for pct in percentiles)})"

    def sketch_expr(column: str) -> str:
        value_expr = f"nanvl(double({column}), NULL)"
        estimates_expr = (
            f"percentile_approx({value_expr}, {fractions_expr}, {_PERCENTILE_ACCURACY})"
        )
        return f"struct('{column}', count({value_expr}), {estimates_expr})"

    measures_expr = f"array({sketch_expr('confidence')}, {sketch_expr('area_pixels')})"
    sketches = aggregate_by(
        detections, ["class_name"], measures=measures_expr
    ).selectExpr("class_name", "inline(measures) AS (measure, value_count, estimates)")
    percentile_pairs = (
        f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return sketches.selectExpr(
        "*", f"inline({percentile_pairs}) AS (pct, estimate)"
    ).select("class_name", "measure", "pct", "value_count", "estimate")


def find_frequent_sources(
    staging_rows: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every source with at least ``min_share`` of staged rows, and none below half of that.

    The frequent-items sketch is sized to keep its error below a tenth of ``min_share``, and the
    cutoff is midway between the two bounds.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1")
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    sketch = aggregate_by(
        staging_rows.filter("source_id <> ''"),
        [],
        lines="count(*)",
        leaders=f"approx_top_k(source_id, {top_k}, {max_items_tracked})",
    )
    top_sources = sketch.selectExpr(
        "lines", "inline(leaders) AS (source_id, approx_rows)"
    )
    return top_sources.filter(f"approx_rows >= lines * {0.75 * min_share!r}D").drop(
        "lines"
    )
