"""Edge-case tests for the scalar SQL expressions."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from sightlake.functions import (
    colors,
    geometry,
    naming,
    numbers,
    parsing,
    ranges,
    timing,
)
from sightlake.functions.expressions import quote
from tests.support.rows import EDGE_CASE_NAMES, make_df


def evaluate(spark, sql, data_type, inputs):
    """Evaluate a SQL expression for each input value, supplied as column ``v``."""
    input_df = make_df(spark, ({"v": value} for value in inputs), f"v {data_type}")
    return input_df.selectExpr(f"{sql} AS result").toArrow()["result"].to_pylist()


def assert_evaluates_to(spark, sql, data_type, expected):
    assert dict(zip(expected, evaluate(spark, sql, data_type, expected))) == expected


@pytest.mark.parametrize("places", [2, 4, 6, 8])
def test_round_binary_matches_python_round(spark, places):
    rng = random.Random(places)
    ties = [
        (rng.randrange(10 ** rng.randint(1, 15)) + 0.5) / 10**places
        for _ in range(1500)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    area_ratios = [n / (640 * 480) for n in range(2000)]
    inputs = [
        *ties,
        *near_ties,
        *area_ratios,
        *(-tie for tie in ties),
        0.615,
        0.625,
        1e300,
        5e-324,
        math.inf,
    ]
    rounded = evaluate(spark, numbers.round_binary("v", places), "double", inputs)
    assert rounded == [round(value, places) for value in inputs]


def test_mean_is_rounded_once_with_ties_away_from_zero(spark):
    cases = [
        (1, 8),
        (-1, 8),
        (201, 200),
        (4_999_999_999, 10**12),
        (-1, 1000),
        (2**62, 2**31),
    ]
    precision = Decimal("0.01")
    expected = {
        (a, b): float((Decimal(a) / b).quantize(precision, ROUND_HALF_UP))
        for a, b in cases
    }
    assert_evaluates_to(
        spark, numbers.rounded_mean("v[0]", "v[1]"), "array<long>", expected
    )


def test_parse_double(spark):
    valid = {" 42 ": 42, "+7": 7, ".5": 0.5, "5.": 5, "1e2": 100, "-INF": -math.inf}
    invalid = [
        "",
        "x",
        "1d",
        "1f",
        "0x1F",
        "1,5",
        "NaN",
        "1e",
        "--1",
        "١",
        "1\x01",
        None,
    ]
    assert_evaluates_to(
        spark, parsing.parse_double("v"), "string", valid | dict.fromkeys(invalid)
    )


def test_integers_truncate_and_default_to_zero(spark):
    expected = {
        12.7: 12,
        -3.9: -3,
        2.0**31 - 1: 2**31 - 1,
        2.0**31: 0,
        math.inf: 0,
        None: 0,
    }
    assert_evaluates_to(spark, parsing.int_or_zero("v"), "double", expected)


def test_parse_boolean(spark):
    expected = dict.fromkeys(["TRUE", "1", "Yes", "SÍ", "si"], True)
    expected |= dict.fromkeys(["y", "1.0", " true", "", None], False)
    assert_evaluates_to(spark, parsing.parse_boolean("v"), "string", expected)


def test_null_markers_match_exactly(spark):
    assert_evaluates_to(
        spark,
        parsing.parse_string("v"),
        "string",
        {"NA": None, "": None, "none": "none", " NA": " NA"},
    )


def test_window_start(spark):
    expected = {
        12.4: 10,
        9.9999: 0,
        10.0: 10,
        -0.1: -10,
        -5e-324: -10,
        math.inf: 0,
        1e12: 0,
    }
    expected |= {2147483639.9: 2147483630, 2147483640.0: 0, -2147483640.0: -2147483640}
    assert_evaluates_to(spark, timing.window_start("'video'", "v"), "double", expected)
    assert_evaluates_to(spark, timing.window_start("'image'", "v"), "double", {25.0: 0})


def test_nearest_color_breaks_ties_by_palette_order(spark):
    expected = {(64, 0, 64): "black", (255, 210, 0): "yellow", (64, 64, 64): "brown"}
    expected |= {rgb: name for name, rgb in colors.PALETTE.items()}
    assert_evaluates_to(
        spark,
        colors.nearest_color_name(["v[0]", "v[1]", "v[2]"]),
        "array<int>",
        expected,
    )


def test_grid_regions(spark):
    expected = {
        (0.5, 0.5): "middle-center",
        (0.33, 1 / 3): "middle-left",
        (2 / 3, 0.0): "top-right",
    }
    assert_evaluates_to(
        spark, geometry.grid_region("v[0]", "v[1]"), "array<double>", expected
    )


def test_detection_id_ignores_parent_directory(spark):
    sql = naming.detection_id(naming.base_name("v"), "10", "2", "0")
    paths = ["video_01.mp4", "site/video_01.mp4", "/site/video_01.mp4//"]
    assert_evaluates_to(
        spark,
        sql,
        "string",
        dict.fromkeys(paths, "35c6248c6bb575019a3af085c6209a33") | {None: None},
    )


def test_batch_names(spark):
    expected = {"a/b\\c d,É.mp4": "batch_video_a_b_c_d,É.mp4_-10_0.csv"}
    assert_evaluates_to(
        spark, naming.batch_name("'video'", "v", "-10", "0"), "string", expected
    )


def test_label_text(spark):
    expected = {
        0.615: "mug 0.61",
        0.625: "mug 0.62",
        0.375: "mug 0.38",
        1.0: "mug 1.00",
    }
    assert_evaluates_to(spark, naming.label_text("'mug'", "v"), "double", expected)


def test_quoted_strings_round_trip(spark):
    strings = [*EDGE_CASE_NAMES, "it's", "\\'", "${spark.master}"]
    assert list(spark.range(1).selectExpr(*map(quote, strings)).first()) == strings


@pytest.mark.parametrize("reach", [1, 2, 10, 16, 17])
def test_range_join_keys_match_once_in_range_and_only_for_ascending_pairs(spark, reach):
    inputs = [*range(-40, 40), 2**31 - 2, 2**31 - 1, -(2**31), -(2**31) + 1]
    keys_above = zip(
        inputs, evaluate(spark, ranges.marks_above("v", reach), "int", inputs)
    )
    keys_up_to = zip(
        inputs, evaluate(spark, ranges.marks_up_to("v", reach), "int", inputs)
    )
    for (low, low_keys), (high, high_keys) in product(keys_above, keys_up_to):
        if high - low <= reach:
            assert sum(key in high_keys for key in low_keys) == (low < high)
