"""Tests for sketch error bounds and for model quality against simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from sightlake.functions.colors import CHANNELS, PALETTE
from sightlake.operators import palette, plausibility, sketches
from sightlake.queries import detections, staging
from tests.support.compare import collect_dicts, read_table_rows, values
from tests.support.rows import detection, make_df


def test_staging_profile(spark, data_dir):
    staged_rows = read_table_rows(data_dir, "staging_rows")
    profile = collect_dicts(staging.approx_staging_profile(spark, data_dir))
    expected_groups = {("run", row["run_no"]) for row in staged_rows} | {("all", None)}
    assert Counter((row["scope"], row["run_no"]) for row in profile) == Counter(
        expected_groups
    )
    for profile_row in profile:
        group_rows = [
            row for row in staged_rows if profile_row["run_no"] in (None, row["run_no"])
        ]
        assert profile_row["total_rows"] == len(group_rows)
        for estimate_column, column in (
            ("approx_ids", "detection_id"),
            ("approx_sources", "source_id"),
        ):
            exact_count = len({row[column] for row in group_rows} - {None, ""})
            assert profile_row[estimate_column] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_sketches_handle_empty_input(spark):
    empty_df = make_df(spark, [], "run_no int, detection_id string, source_id string")
    assert sketches.profile_deliveries(empty_df).collect() == [("all", None, 0, 0, 0)]
    assert sketches.find_frequent_sources(empty_df).isEmpty()


def test_class_quantiles(spark, data_dir):
    groups = {}
    for row in read_table_rows(data_dir, "final_objects"):
        for measure in ("confidence", "area_pixels"):
            if not math.isnan(row[measure]):
                groups.setdefault((row["class_name"], measure), []).append(row[measure])
    result = collect_dicts(detections.approx_class_quantiles(spark, data_dir))
    assert len(result) == len(groups) * len(sketches.PERCENTILES)
    for quantile in result:
        sorted_values = sorted(groups[quantile["class_name"], quantile["measure"]])
        min_rank = bisect_left(sorted_values, quantile["estimate"]) + 1
        max_rank = bisect_right(sorted_values, quantile["estimate"])
        tolerance = 0.01 * len(sorted_values) + 1
        assert quantile["value_count"] == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_values) * quantile["pct"] / 100
            <= max_rank + tolerance
        )


def assert_frequency_estimates(result_df, exact_counts):
    total = exact_counts.total()
    estimates = dict(values(result_df, "source_id", "approx_rows"))
    assert set(estimates) >= {
        source for source, count in exact_counts.items() if count >= 0.01 * total
    }
    for source, estimate in estimates.items():
        assert (
            exact_counts[source]
            >= 0.005 * total
            >= abs(estimate - exact_counts[source])
        )


def test_frequent_sources(spark, data_dir):
    sources = (row["source_id"] for row in read_table_rows(data_dir, "staging_rows"))
    assert_frequency_estimates(
        staging.frequent_sources(spark, data_dir), Counter(filter(None, sources))
    )


def test_frequent_sources_when_cardinality_exceeds_sketch_capacity(spark):
    source_expr = "CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    staged_df = spark.range(200_000).selectExpr(f"{source_expr} AS source_id")
    exact_counts = Counter(just=2000, rare=800) + Counter(range(197_200))
    assert_frequency_estimates(sketches.find_frequent_sources(staged_df), exact_counts)


def assert_palette_no_worse_than_fixed(result_df, rows):
    colors = np.array(
        [[row[channel] for channel in CHANNELS] for row in rows], float
    ).reshape(-1, 3)
    colors = colors[((colors >= 0) & (colors <= 255)).all(axis=1)]
    clusters = sorted(collect_dicts(result_df), key=lambda cluster: cluster["color_no"])
    num_clusters = min(10, len(np.unique(colors, axis=0)))
    assert [cluster["color_no"] for cluster in clusters] == list(
        range(1, num_clusters + 1)
    )
    if not num_clusters:
        return
    centers = np.array(
        [[cluster[name] for name in ("red", "green", "blue")] for cluster in clusters]
    )
    distances = ((colors[:, None] - centers) ** 2).sum(axis=2)
    for index, cluster in enumerate(clusters):
        member_mask = distances.argmin(axis=1) == index
        assert (
            cluster["members"]
            == member_mask.sum()
            <= clusters[max(index - 1, 0)]["members"]
        )
        assert cluster["squared_error"] == pytest.approx(
            distances[member_mask, index].sum()
        )
        assert math.dist(colors[member_mask].mean(axis=0), centers[index]) <= 3
    baseline_distances = (
        (colors[:, None] - np.array(list(PALETTE.values()))) ** 2
    ).sum(axis=2)
    assert distances.min(axis=1).sum() <= baseline_distances.min(axis=1).sum()


def test_learns_palette_from_test_tables(spark, data_dir):
    rows = read_table_rows(data_dir, "final_objects")
    assert_palette_no_worse_than_fixed(
        detections.learn_color_palette(spark, data_dir), rows
    )


@pytest.mark.parametrize(
    "colors",
    [
        [(300, 0, 0)],
        [(1, 1, 1), (1, 1, 2), (1, 1, 2), (200, 0, 0)],
        [(n * n % 13, n * 7 % 11, n % 5) for n in range(40)],
        list(PALETTE.values()) * 2,
    ],
    ids=["none", "three", "one small cloud", "the fixed palette"],
)
def test_learns_palette_from_few_colors(spark, colors):
    rows = [detection("", **dict(zip(CHANNELS, color))) for color in colors]
    assert_palette_no_worse_than_fixed(
        palette.learn_palette(make_df(spark, rows)), rows
    )


def test_class_model_beats_majority_baseline_on_unseen_detections(spark, data_dir):
    training_rows = read_table_rows(data_dir, "final_objects")
    staged_ids = {
        row["detection_id"] for row in read_table_rows(data_dir, "stage_objects")
    }
    scored_rows = collect_dicts(detections.class_plausibility(spark, data_dir))
    new_ids = staged_ids - {row["detection_id"] for row in training_rows}
    assert sorted(row["detection_id"] for row in scored_rows) == sorted(new_ids)
    assert all(
        0 <= row["plausibility"] <= row["predicted_probability"] <= 1
        for row in scored_rows
    )

    [(majority_class, _)] = Counter(
        row["class_name"] for row in training_rows
    ).most_common(1)
    correct_count = sum(
        row["predicted_class"] == row["class_name"] for row in scored_rows
    )
    assert correct_count > sum(
        row["class_name"] == majority_class for row in scored_rows
    )


def test_class_label_does_not_leak_into_prediction(spark):
    tall_box = (20, 10, 50, 150)
    wide_box = (20, 150, 220, 170)
    training_rows = [detection("", tall_box)] * 9 + [
        detection("", wide_box, class_name="desk")
    ] * 3
    test_rows = [
        detection(name, wide_box, class_name=name)
        for name in ("desk", "person", "unheard of")
    ]
    model = plausibility.fit_class_model(make_df(spark, training_rows))
    desk, person, unknown = sorted(
        plausibility.score_classes(make_df(spark, test_rows), model).collect()
    )
    assert desk[2:4] == person[2:4] == unknown[2:4] == ("desk", desk.plausibility)
    assert desk.plausibility > 0.5 > person.plausibility > unknown.plausibility == 0
    per_class_scores = sorted(
        plausibility.score_classes(make_df(spark, test_rows), model, limit=1).collect()
    )
    assert list(map(tuple, per_class_scores)) == [
        pytest.approx(tuple(row)) for row in (desk, person, unknown)
    ]


def test_empty_training_set_yields_null_prediction(spark):
    model = plausibility.fit_class_model(make_df(spark, []))
    scored_df = plausibility.score_classes(make_df(spark, [detection("a")]), model)
    assert scored_df.collect() == [("a", "person", None, 0.0, 0.0)]
