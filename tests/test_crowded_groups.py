"""Test that operators return the same rows with their default and skew-handling plans.

Group size limits are set low so that small inputs trigger skew handling.
"""

import random
from itertools import groupby

import numpy as np
import pytest

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators import (
    annotation,
    chains,
    groups,
    neighbors,
    presence,
    suppression,
    tracking,
)
from sightlake.queries import boxes, detections
from sightlake.schema import CAMERA_SCHEMA, CORNER_COLUMNS, STORED_SCHEMA
from tests.support import brute_force, media
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.rows import detection, make_df, write_parquet


def random_box(rng):
    """Generate a random box, usually on a coarse grid to produce touching edges and duplicates.

    A small fraction of the boxes are empty or span the full int32 range.
    """
    if rng.random() < 0.03:
        return rng.choice(
            [(-(2**31), -(2**31), 2**31 - 1, 2**31 - 1), (9, 9, 2, 2), (4, 4, 4, 9)]
        )
    cell_size = rng.choice([1, 2, 5, 5, 11])
    x, y = (rng.randint(-2, 5) * cell_size for _ in "xy")
    return x, y, x + rng.randint(1, 6) * cell_size, y + rng.randint(1, 6) * cell_size


def compute_iou(row_a, row_b):
    def area(left, top, right, bottom):
        return max(right - left, 0) * max(bottom - top, 0)

    a, b = ([row[corner] for corner in CORNER_COLUMNS] for row in (row_a, row_b))
    intersection = area(*map(max, a[:2], b[:2]), *map(min, a[2:], b[2:]))
    return intersection and intersection / (area(*a) + area(*b) - intersection)


def round_trip_parquet(spark, directory, rows):
    return spark.read.parquet(write_parquet(directory / "final_objects.parquet", rows))


@pytest.fixture(autouse=True)
def several_partitions(configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configured({"spark.sql.shuffle.partitions": "4"})


@pytest.fixture
def scores(spark):
    rng = random.Random(1)
    rows = [
        {
            "id": n,
            "key": rng.choice([0, 0, 1, n % 40]),
            "score": rng.choice([1, 1, n % 9]),
        }
        for n in range(400)
    ]
    return rows, make_df(spark, rows, "id int, key int, score int").repartition(3)


def test_add_row_numbers(scores):
    rows, df = scores
    sorted_rows = sorted(rows, key=lambda row: (row["key"], -row["score"], row["id"]))
    grouped = groupby(sorted_rows, lambda row: row["key"])
    expected = [
        dict(row, place=n) for _, group in grouped for n, row in enumerate(group)
    ]
    assert_rows(
        groups.add_row_numbers(df, ["key"], ["-score", "id"], "place", limit=20),
        expected,
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_with_group_aggregates(scores, monkeypatch, broadcast_keys):
    monkeypatch.setattr(groups, "BROADCAST_KEYS", broadcast_keys)
    rows, df = scores
    expected = [
        dict(row, total=sum(r["id"] for r in rows if r["key"] == row["key"]))
        for row in rows
    ]
    assert_rows(
        groups.with_group_aggregates(df, ["key"], 20, total="sum(id)"), expected
    )


def test_related_object_flags_match_sql_in_dense_frames(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        detection(
            str(n),
            random_box(rng),
            frame_number=rng.choice([0, 0, 1, n % 50]),
            class_name=rng.choices(["person", "backpack", "cell phone"], [30, 1, 1])[0],
        )
        for n in range(500)
    ]
    flags_df = neighbors.related_object_flags(
        round_trip_parquet(spark, tmp_path, rows), limit=10
    )
    assert_matches_sql(flags_df, tmp_path, detections.RELATED_OBJECT_FLAGS_SQL)


def test_tracking_matches_sql_in_dense_frames(spark, tmp_path):
    rng = random.Random(3)
    frame_numbers = [-4, 0, 0, 0, 5, 6, 16, 27]
    rows = [
        detection(
            f"{n:x}",
            random_box(rng),
            frame_number=rng.choice(frame_numbers),
            source_id=source,
        )
        for n, source in enumerate(["busy"] * 600 + ["quiet"] * 20)
    ]
    tracks_df = tracking.track_objects(
        round_trip_parquet(spark, tmp_path, rows), limit=20
    )
    assert_matches_sql(
        tracks_df.drop("source_id", "frame_number"), tmp_path, detections.TRACKS_SQL
    )


def test_dense_tracking_matches_brute_force_with_bounded_rows_per_join_key(
    spark, monkeypatch
):
    def make_random_detection(index):
        x, y, width, height = (
            rng.randrange(*bounds) for bounds in ((200,), (200,), (40, 120), (40, 120))
        )
        return detection(
            f"{index:04}", (x, y, x + width, y + height), frame_number=index % 2
        )

    def find_best_match(row, candidates):
        best = min(
            candidates,
            key=lambda other: (-compute_iou(row, other), other["detection_id"]),
        )
        return best["detection_id"] if compute_iou(row, best) >= 0.3 else None

    def spy_pairs(earlier, later, keys):
        max_group_sizes.append(
            later.groupBy(*keys).count().selectExpr("max(count)").first()[0] or 0
        )
        return original_pairs(earlier, later, keys)

    rng = random.Random(5)
    max_group_sizes = []
    original_pairs = tracking._pairs
    monkeypatch.setattr(tracking, "_pairs", spy_pairs)
    rows = list(map(make_random_detection, range(700)))
    matches = {
        row["detection_id"]: find_best_match(row, rows[1 - i % 2 :: 2])
        for i, row in enumerate(rows)
    }
    expected = {
        (row_id, matches[row_id])
        for row_id in list(matches)[1::2]
        if matches.get(matches[row_id]) == row_id
    }
    tracks_df = tracking.track_objects(make_df(spark, rows), limit=4)
    assert (
        set(
            tracks_df.filter("step_no = 2").select("detection_id", "track_id").collect()
        )
        == expected
    )
    assert max(max_group_sizes) <= 12


def test_box_colors_splits_dense_frame_across_partitions(spark):
    rng = random.Random(6)
    image = np.random.default_rng(6).integers(0, 256, (40, 50, 3), np.uint8)
    corners = ("x1", "y1", "x2", "y2")
    box_rows = [
        dict(zip(corners, random_box(rng)), box_id=n, frame_id=n % 3 * n % 7)
        for n in range(300)
    ]
    frames = [media.make_camera_frame(n, n, image) for n in range(7)]
    colors_df = annotation.box_colors(
        make_df(
            spark,
            box_rows,
            "box_id long, frame_id long, x1 double, y1 double, x2 double, y2 double",
        ),
        make_df(spark, frames, CAMERA_SCHEMA),
        limit=20,
    )
    assert_rows(
        colors_df,
        [
            box | brute_force.measure_dominant_color(image.tolist(), box)
            for box in box_rows
        ],
    )
    frame_partitions = colors_df.selectExpr(
        "frame_id", "spark_partition_id()"
    ).collect()
    assert (
        len(
            {
                partition_id
                for frame_id, partition_id in frame_partitions
                if frame_id == 0
            }
        )
        > 1
    )


def test_long_track_is_linked_across_segments(spark):
    rows = [detection(f"{-n:x}", frame_number=10 * n) for n in range(3000)]
    tracks_df = tracking.track_objects(make_df(spark, rows))
    expected = [
        dict(row, track_id="0", step_no=n, track_length=3000)
        for n, row in enumerate(rows, 1)
    ]
    assert_rows(tracks_df, expected)


def test_resolves_chains_across_partitions(spark):
    rows = [
        {
            "id": f"{length}:{step}",
            "before": f"{length}:{step - 1}" if step > 1 else None,
        }
        | {"chain_id": f"{length}:1", "step_no": step, "chain_length": length}
        for length in (1, 2, 3, 21)
        for step in range(1, length + 1)
    ]
    partitioned_df = make_df(spark, rows, "id string, before string").repartition(
        5, "id"
    )
    assert_rows(chains.resolve_chains(partitioned_df, "id", "before"), rows)


def reference_nms(rows, max_overlap=0.5):
    kept_by_pass = {}
    for row in sorted(rows, key=lambda row: (-row["confidence"], row["box_id"])):
        kept_boxes = kept_by_pass.setdefault(row["pass_id"], [])
        suppressor_id = next(
            (r["box_id"] for r in kept_boxes if compute_iou(r, row) > max_overlap), None
        )
        kept_boxes += [row] if suppressor_id is None else []
        yield dict(row, kept=suppressor_id is None, suppressed_by=suppressor_id)


def test_nms_matches_reference_on_test_tables(spark, data_dir):
    sql = f"""
        SELECT * FROM raw_boxes JOIN ({boxes.BOX_GEOMETRY_SQL}) USING (box_id)
        SEMI JOIN ({boxes.NUMBER_BOXES_SQL}) USING (box_id)
    """
    expected = reference_nms(run_sql(data_dir, sql).to_pylist())
    assert_rows(boxes.suppress_overlapping_boxes(spark, data_dir), expected)


@pytest.mark.parametrize("max_overlap", [0.0, 0.5])
def test_nms_matches_reference_in_dense_passes(spark, max_overlap):
    rng = random.Random(4)
    clustered_boxes = [
        detection(
            "", random_box(rng), box_id=n, pass_id=n % 9 // 7, confidence=n % 5 / 5
        )
        for n in range(200)
    ]
    chained_boxes = [
        detection("", (3 * n, 0, 3 * n + 10, 10), box_id=900 + n, pass_id=2)
        for n in range(150)
    ]
    df = make_df(
        spark,
        clustered_boxes + chained_boxes,
        f"box_id long, pass_id long, {STORED_SCHEMA}",
    )
    result_df = suppression.suppress_overlaps(df, max_overlap, limit=61)
    assert_rows(result_df, reference_nms(clustered_boxes + chained_boxes, max_overlap))


def test_nms_resolves_disjoint_boxes_in_one_iteration(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        suppression, "top_rows", lambda *args: calls.append(1) or groups.top_rows(*args)
    )
    grid_df = spark.range(64_000).selectExpr(
        "id AS box_id", "id % 250 * 7 AS x_min", "id div 250 * 7 AS y_min"
    )
    grid_df = with_sql_columns(
        grid_df, pass_id="1L", confidence="0.5D", x_max="x_min + 5", y_max="y_min + 5"
    )
    result_df = suppression.suppress_overlaps(grid_df)
    assert result_df.filter("kept").count() == 64_000 and len(calls) == 1


def test_presence_intervals_across_block_boundaries(spark, tmp_path):
    block_size = 2**presence.BLOCK_BITS
    regular_frames = range(-block_size, 2 * block_size + 100, 30)
    boundary_frames = [
        5 * block_size - 16,
        5 * block_size + 14,
        6 * block_size - 1,
        6 * block_size + 30,
        2**31 - 1,
        -(2**31),
    ]
    isolated_frames = [
        7 * block_size + 10,
        7 * block_size + 500,
        7 * block_size + 500,
        8 * block_size - 10,
    ]
    rows = [
        detection(str(n), frame_number=frame)
        for n, frame in enumerate([*regular_frames, *boundary_frames, *isolated_frames])
    ]
    intervals_df = presence.presence_intervals(
        round_trip_parquet(spark, tmp_path, rows)
    )
    assert_matches_sql(intervals_df, tmp_path, detections.PRESENCE_INTERVALS_SQL)
