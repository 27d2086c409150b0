"""Tests that queries return the same rows as their reference SQL, on data that includes edge cases."""

import pytest

from sightlake.queries import boxes, detections, sales, staging, streams, warehouse
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    boxes.box_geometry: boxes.BOX_GEOMETRY_SQL,
    boxes.nearest_color: boxes.NEAREST_COLOR_SQL,
    boxes.number_boxes: boxes.NUMBER_BOXES_SQL,
    boxes.box_labels: boxes.BOX_LABELS_SQL,
    boxes.enrich_boxes: boxes.ENRICH_BOXES_SQL,
    boxes.staging_csv_append: boxes.STAGED_SOURCE_TOTALS_SQL,
    boxes.boxes_to_window_counts: boxes.BOX_WINDOW_COUNTS_SQL,
    boxes.confidence_threshold_sweep: boxes.THRESHOLD_SWEEP_SQL,
    boxes.source_name_collisions: boxes.NAME_COLLISIONS_SQL,
    staging.coerce_staging_types: staging.TYPED_STAGING_SQL,
    staging.clean_detections: staging.CLEAN_DETECTIONS_SQL,
    staging.new_records: staging.NEW_RECORDS_SQL,
    staging.rejected_rows: staging.REJECTED_ROWS_SQL,
    staging.cleaning_funnel: staging.CLEANING_FUNNEL_SQL,
    staging.load_summary: staging.LOAD_SUMMARY_SQL,
    staging.coercion_losses: staging.COERCION_LOSSES_SQL,
    staging.duplicate_id_conflicts: staging.ID_CONFLICTS_SQL,
    staging.load_reconciliation: staging.RECONCILIATION_SQL,
    staging.blocked_corrections: staging.BLOCKED_CORRECTIONS_SQL,
    warehouse.create_warehouse_tables: warehouse.TABLE_COLUMNS_SQL,
    warehouse.publish_stage_as_final: warehouse.PUBLISHED_TOTALS_SQL,
    warehouse.repair_ledger: warehouse.LEDGER_REPAIRS_SQL,
    warehouse.merge_latest: warehouse.MERGED_SQL,
    warehouse.merge_change_summary: warehouse.MERGE_CHANGES_SQL,
    warehouse.run_report: warehouse.RUN_METRICS_SQL,
    detections.objects_by_class: detections.OBJECTS_BY_CLASS_SQL,
    detections.persons_by_video: detections.PERSONS_BY_VIDEO_SQL,
    detections.avg_area_by_class: detections.AVG_AREA_BY_CLASS_SQL,
    detections.colors_by_class: detections.COLORS_BY_CLASS_SQL,
    detections.objects_by_window: detections.OBJECTS_BY_WINDOW_SQL,
    detections.regions_by_class: detections.REGIONS_BY_CLASS_SQL,
    detections.peak_persons_by_window: detections.PEAK_PERSONS_SQL,
    detections.top_detections_by_class: detections.TOP_DETECTIONS_SQL,
    detections.source_catalog: detections.SOURCE_CATALOG_SQL,
    detections.class_cooccurrence: detections.CLASS_COOCCURRENCE_SQL,
    detections.presence_intervals: detections.PRESENCE_INTERVALS_SQL,
    detections.related_object_flags: detections.RELATED_OBJECT_FLAGS_SQL,
    detections.track_objects: detections.TRACKS_SQL,
    detections.distinct_persons_by_video: detections.DISTINCT_PERSONS_SQL,
    detections.derived_column_audit: detections.DERIVED_COLUMN_AUDIT_SQL,
    sales.sales_by_product: sales.SALES_BY_PRODUCT_SQL,
    sales.sales_by_country_year: sales.SALES_BY_COUNTRY_YEAR_SQL,
    sales.sales_by_dealsize: sales.SALES_BY_DEALSIZE_SQL,
    sales.sales_filter_counts: sales.SALES_FILTER_COUNTS_SQL,
    streams.stream_merge_latest: warehouse.MERGED_SQL,
    streams.stream_objects_by_window: streams.STAGED_WINDOW_COUNTS_SQL,
    streams.stream_presence_intervals: streams.STAGED_PRESENCE_SQL,
    streams.stream_sales_totals: sales.SALES_BY_COUNTRY_YEAR_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


SORT_KEYS = {
    detections.objects_by_class: lambda row: -row.total_objects,
    detections.persons_by_video: lambda row: -row.total_persons,
    detections.avg_area_by_class: lambda row: -row.avg_bbox_area,
    detections.colors_by_class: lambda row: (row.class_name, -row.total),
    detections.objects_by_window: lambda row: (row.source_id, row.batch_window_start),
    sales.sales_by_product: lambda row: -row.total_sales,
    sales.sales_by_dealsize: lambda row: -row.total_sales,
    sales.sales_by_country_year: lambda row: (row.year_id or 0, -row.total_sales),
}


@pytest.mark.parametrize("query", SORT_KEYS, ids=lambda query: query.__name__)
def test_report_is_sorted(spark, data_dir, query):
    report = query(spark, data_dir).collect()
    assert report == sorted(report, key=SORT_KEYS[query])
