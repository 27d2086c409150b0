"""Tests for enrichment, cleaning and merging against hand-computed expected results."""

import math

import pytest

from sightlake.operators import (
    analytics,
    cleaning,
    enrichment,
    id_filter,
    merging,
    quality,
)
from sightlake.schema import RECORD_COLUMNS, STORED_COLUMNS, MissingColumnsError
from tests.support import media
from tests.support.compare import assert_rows, collect_dicts, values
from tests.support.rows import (
    RAW_BOX_SCHEMA,
    detection,
    make_df,
    make_raw_box,
    make_staging_df,
)

ORDER_COLUMNS = ["line_id"]


def enrich(spark, boxes):
    classes_df = make_df(spark, media.CLASSES, media.CLASS_SCHEMA)
    enriched_df = enrichment.enrich_boxes(
        make_df(spark, boxes, RAW_BOX_SCHEMA), classes_df
    )
    return {row["box_id"]: row for row in collect_dicts(enriched_df)}


def test_enrichment_populates_all_record_columns(spark):
    record = enrich(spark, [make_raw_box(1, (20.5, 29.5, 60.2, 110))])[1]
    expected = detection(record["detection_id"])
    assert record == {"box_id": 1, **{name: expected[name] for name in RECORD_COLUMNS}}


def test_enrichment_handles_edge_case_boxes(spark):
    records = enrich(
        spark,
        [
            make_raw_box(1, (700, 10, 720, 50), confidence=0.35),
            make_raw_box(2, (math.nan, 0, 5, 5), confidence=0.9),
            make_raw_box(3, (0, 0, 10, 20), frame_width=0, class_id=77, fps=None),
            make_raw_box(4, (0, 0, 10, 20), confidence=0.349),
            make_raw_box(5, (-9, -9, 900, 900), source_type="image"),
        ],
    )
    assert {box_id: row["local_object_id"] for box_id, row in records.items()} == {
        3: 0,
        5: 1,
        1: 2,
    }
    out_of_frame = records[1].items()
    missing_metadata = records[3].items()
    full_frame = records[5].items()
    assert out_of_frame >= {"x_min": 700, "x_max": 400, "width": 0, "dom_r": 0}.items()
    assert (
        missing_metadata
        >= {"bbox_area_ratio": 0.0, "class_name": "77", "fps": 30.0}.items()
    )
    assert (
        full_frame >= {"bbox_area_ratio": 1.0, "timestamp_sec": 0.0, "fps": 0.0}.items()
    )


@pytest.fixture
def staged(spark):
    return make_staging_df(
        spark,
        [
            detection("bad first", confidence=2),
            detection("bad first"),
            detection("keyless first", class_name="N/A"),
            detection("keyless first"),
            detection("unreadable confidence", confidence="high"),
            detection("unreadable width", width="wide"),
            detection("swapped", box=(60, 30, 20, 110)),
            detection("twice"),
            detection("twice", confidence=0.9),
        ],
    )


def test_cleaning_stages_run_in_order(staged):
    cleaned_df = cleaning.clean_detections(staged.repartition(5), ORDER_COLUMNS)
    assert cleaned_df.columns == list(STORED_COLUMNS)
    valid_rows = [detection("keyless first"), detection("twice")]
    assert_rows(
        cleaned_df, [*valid_rows, detection("unreadable confidence", confidence=0.0)]
    )


def test_funnel_and_rejection_reasons_account_for_every_row(staged):
    assert tuple(cleaning.cleaning_funnel(staged, ORDER_COLUMNS).first()) == (
        9,
        1,
        2,
        3,
        3,
    )
    rejected_df = quality.find_rejected_rows(staged.selectExpr("*", "1 AS run_no"))
    assert values(rejected_df, "line_id", "reason", "first_line_id") == [
        (0, "confidence", None),
        (1, "duplicate", 0),
        (2, "null_key", None),
        (5, "size", None),
        (6, "corners", None),
        (8, "duplicate", 7),
    ]


def test_filter_new_records_excludes_ids_in_ledger(spark, staged):
    ledger_df = make_df(spark, [{"detection_id": "twice"}] * 2, "detection_id string")
    new_df = cleaning.filter_new_records(
        cleaning.clean_detections(staged, ORDER_COLUMNS), ledger_df
    )
    assert values(new_df, "detection_id") == ["keyless first", "unreadable confidence"]


def test_summaries_return_zeros_for_empty_input(spark):
    empty_df = make_staging_df(spark, [])
    assert set(cleaning.cleaning_funnel(empty_df, ORDER_COLUMNS).first()) == {0}
    assert set(cleaning.load_summary(empty_df, ORDER_COLUMNS, empty_df).first()) == {0}


def test_missing_columns_are_reported_in_sorted_order(staged):
    invalid_df = staged.drop("width").withColumnRenamed("fps", "FPS")
    with pytest.raises(MissingColumnsError, match="fps, width"):
        cleaning.clean_detections(invalid_df, ORDER_COLUMNS)


def test_upsert_selects_latest_version(spark):
    stored = [
        detection(name) for name in ("alone", "newer", "older", "tied", "undated")
    ]
    expected_upserts = [
        detection("newer", ingestion_date="2027", confidence=0.1),
        detection("tied", confidence=0.2, dom_r=1),
        detection("inserted", ingestion_date=None, confidence=math.nan),
    ]
    superseded = [
        detection("older", ingestion_date="2025", confidence=1.0),
        detection("tied", confidence=0.1, dom_r=255),
        detection("undated", ingestion_date=None),
        detection("inserted", ingestion_date=None, confidence=math.inf),
    ]
    latest_df = merging.latest_versions(
        make_df(spark, superseded + expected_upserts * 2)
    )
    assert_rows(
        merging.select_upserts(latest_df, make_df(spark, stored)), expected_upserts
    )


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    table_df, ids_df = (
        spark.range(0, 200_000, n).selectExpr("string(id) AS detection_id")
        for n in (1, 4)
    )
    candidates_df = id_filter.filter_possible_matches(table_df, ids_df)
    assert ids_df.subtract(candidates_df).isEmpty() and candidates_df.count() < 50_500


def test_previews_show_stored_rows(spark):
    df = make_df(spark, [detection(str(n), confidence=n / 100) for n in range(30)])
    confidences = values(analytics.preview(df), "confidence")
    assert len(set(confidences)) == 20 and set(confidences) <= {
        n / 100 for n in range(30)
    }
    assert [len(row) for row in analytics.whole_row_preview(df).collect()] == [35] * 5
