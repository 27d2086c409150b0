"""Duplicate box detection using greedy, class-agnostic non-maximum suppression (NMS).

Whether a box is kept depends on all higher-confidence boxes in its pass, so each pass is processed
in rank order. A regular pass runs in a single task. A skewed pass is processed iteratively, in
parallel across the image: each iteration keeps the boxes that overlap no higher-ranked pending box,
plus those that survive NMS among the pass's top-ranked boxes. A spatial join then suppresses the
pending boxes that they overlap.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightlake.functions.expressions import with_sql_columns, aggregate_by
from sightlake.functions.geometry import (
    HAS_AREA,
    index_cell_key,
    intersection_over_union,
    probe_cell_keys,
)
from sightlake.operators.enrichment import DETECTOR_ORDER
from sightlake.operators.groups import add_row_numbers, split_skewed_groups, top_rows
from sightlake.operators.pairing import salt_join_sides
from sightlake.runtime import (
    Materializer,
    broadcast_if_small,
    materialize,
    scratch_tables,
    repartition_if_small,
)
from sightlake.schema import CORNER_COLUMNS
from sightlake.vision.boxes import find_suppressors

MAX_OVERLAP = 0.5
MAX_BOXES_PER_STEP = 8_192
# Boxes per grid cell checked against all others in one iteration; the rest are deferred.
_CANDIDATES_PER_CELL = 64

_INPUT_COLUMNS = ("box_id", "pass_id", "confidence", *CORNER_COLUMNS)
_RESULT_COLUMNS = ("box_id", "pass_id", "suppressed_by")


def suppress_overlaps(
    clipped_boxes: DataFrame,
    max_overlap: float = MAX_OVERLAP,
    limit: int = MAX_BOXES_PER_STEP,
) -> DataFrame:
    """Return whether each clipped box is kept and, if not, which kept box suppresses it.

    A box is suppressed by the highest-confidence kept box in its pass whose intersection over union
    (IoU) with it exceeds ``max_overlap``. ``limit`` caps the boxes per task without affecting the result.
    """
    if not 0 <= max_overlap <= 1:
        raise ValueError("The overlap must lie between 0 and 1")
    regular, skewed = split_skewed_groups(
        clipped_boxes.select(*_INPUT_COLUMNS), ["pass_id"], limit
    )
    results = _suppress_bounded_passes(regular, max_overlap)
    if skewed is not None:
        with scratch_tables(clipped_boxes.sparkSession, "suppression") as keep:
            results = results.union(
                materialize(_suppress_skewed_passes(skewed, max_overlap, limit, keep))
            )
    return results.selectExpr(
        "box_id", "pass_id", "suppressed_by IS NULL AS kept", "suppressed_by"
    )


def _suppress_skewed_passes(
    boxes: DataFrame, max_overlap: float, limit: int, keep: Materializer
) -> DataFrame:
    ranked = keep(add_row_numbers(boxes, ["pass_id"], DETECTOR_ORDER, "place"))
    indexed = with_sql_columns(
        ranked.filter(HAS_AREA).alias("box"), cell=index_cell_key("box", max_overlap)
    )
    pending, kept = indexed, [indexed.limit(0)]
    while not pending.isEmpty():
        candidates = keep(
            top_rows(
                pending, ["pass_id", "cell"], ["place"], _CANDIDATES_PER_CELL, "in_cell"
            )
        )
        unsuppressed = candidates.join(
            _find_first_suppressors(pending, candidates, max_overlap, keep),
            "box_id",
            "anti",
        )
        min_ranks = broadcast_if_small(
            keep(aggregate_by(pending, ["pass_id"], start="min(place)"))
        )
        top_ranked = _suppress_bounded_passes(
            pending.join(min_ranks, "pass_id").filter(f"place < start + {limit}"),
            max_overlap,
        )
        kept_ids = unsuppressed.select("box_id").union(
            top_ranked.filter("suppressed_by IS NULL").select("box_id")
        )
        kept.append(keep(pending.join(kept_ids, "box_id", "semi")))

        suppressed_ids = _find_first_suppressors(
            kept[-1], pending, max_overlap, keep
        ).select("box_id")
        pending = keep(
            pending.join(
                suppressed_ids.union(kept[-1].select("box_id")), "box_id", "anti"
            )
        )
    # The first suppressor found may not be the highest-ranked one, so assign suppressors at the end.
    suppressions = _find_first_suppressors(
        reduce(DataFrame.unionByName, kept), indexed, max_overlap, keep
    )
    return ranked.join(suppressions, "box_id", "left").select(*_RESULT_COLUMNS)


def _suppress_bounded_passes(boxes: DataFrame, max_overlap: float) -> DataFrame:
    """Run NMS on passes of bounded size, vectorized across all passes in each Arrow batch."""

    def suppress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_boxes = batch["boxes"].flatten()
            pass_ids = np.repeat(
                batch["pass_id"].to_numpy(), batch["boxes"].value_lengths()
            )
            corners = np.column_stack(
                [flat_boxes.field(name) for name in CORNER_COLUMNS]
            )
            suppressor_indices = find_suppressors(pass_ids, corners, max_overlap)
            box_ids = flat_boxes.field("box_id")
            suppressor_ids = box_ids.take(
                pa.array(suppressor_indices, mask=suppressor_indices < 0)
            )
            yield pa.record_batch(
                [box_ids, pa.array(pass_ids), suppressor_ids],
                names=list(_RESULT_COLUMNS),
            )

    box_struct = f"struct(-confidence AS doubt, box_id, {', '.join(CORNER_COLUMNS)})"
    boxes_by_pass = aggregate_by(
        boxes.repartition("pass_id"),
        ["pass_id"],
        boxes=f"sort_array(collect_list({box_struct}))",
    )
    return boxes_by_pass.mapInArrow(
        suppress_batches, "box_id bigint, pass_id bigint, suppressed_by bigint"
    )


def _find_first_suppressors(
    suppressors: DataFrame, targets: DataFrame, max_overlap: float, keep: Materializer
) -> DataFrame:
    """Return the first suppressor, if any, that outranks each target with IoU above ``max_overlap``."""
    cell_expr = f"explode({probe_cell_keys('box', max_overlap)})"
    probes = with_sql_columns(
        repartition_if_small(suppressors).drop("cell").alias("box"), cell=cell_expr
    )
    probes, salted_targets = salt_join_sides(probes, targets, ["pass_id", "cell"], keep)
    matches = (
        salted_targets.alias("target")
        .join(probes.alias("striker").hint("merge"), ["pass_id", "cell", "salt"])
        .filter(
            f"striker.place < target.place AND {intersection_over_union('target', 'striker')} > {float(max_overlap)!r}D"
        )
    )
    return aggregate_by(
        matches,
        ["target.box_id"],
        suppressed_by="min_by(striker.box_id, striker.place)",
    )
