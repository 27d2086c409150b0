"""Test data builders for detections, boxes and staging files."""

import csv
import io
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightlake.operators.enrichment import MEANS, RAW_CORNERS
from sightlake.schema import RECORD_COLUMNS, STORED_SCHEMA
from sightlake.sources.staging import string_schema

TIMESTAMP = "2026-04-01 00:00:00"

# Names that CSV quoting, file systems or sorting could mangle.
EDGE_CASE_NAMES = [
    "a b.mp4",
    "a_b.mp4",
    "a,b.mp4",
    'say "hi".mp4',
    '"quoted',
    "back\\",
    " padded ",
    "50%20+=.avi",
    "andén 倉庫.png",
    "two\nlines",
    "crlf\r\nline",
    "#hash",
    "c:*?[x]{y}",
    "007",
    "\uff5e",
    "\U0001f4f7",
    "ñ" * 200,
]

RAW_BOX_SCHEMA = """
    box_id long, pass_id long, source_type string, source_path string, frame_number int, fps double,
    frame_width int, frame_height int, class_id long, confidence double,
    x1 double, y1 double, x2 double, y2 double, mean_r double, mean_g double, mean_b double,
    detected_at timestamp_ntz
"""


def detection(detection_id, box=(20, 30, 60, 110), **changes):
    """Build a valid stored detection record, with optional field overrides."""
    x_min, y_min, x_max, y_max = box
    return {
        "detection_id": detection_id,
        "source_type": "video",
        "source_id": "yard.avi",
        "frame_number": 310,
        "local_object_id": 0,
        "class_id": 0,
        "class_name": "person",
        "confidence": 0.8,
        "x_min": x_min,
        "y_min": y_min,
        "x_max": x_max,
        "y_max": y_max,
        "width": 40,
        "height": 80,
        "area_pixels": 3200,
        "frame_width": 400,
        "frame_height": 200,
        "bbox_area_ratio": 0.04,
        "center_x": 40.0,
        "center_y": 70.0,
        "center_x_norm": 0.1,
        "center_y_norm": 0.35,
        "position_region": "middle-left",
        "dominant_color_name": "gray",
        "dom_r": 120,
        "dom_g": 130,
        "dom_b": 140,
        "timestamp_sec": 12.4,
        "fps": 25.0,
        "ingestion_date": TIMESTAMP,
        "has_backpack": False,
        "has_cellphone": False,
        "nearby_objects_count": 0,
        "batch_window_start": 10,
        "batch_window_end": 20,
        **changes,
    }


def make_raw_box(box_id, corners, **changes):
    return {
        "box_id": box_id,
        "pass_id": 1,
        "source_type": "video",
        "source_path": "site/yard.avi",
        "frame_number": 310,
        "fps": 25.0,
        "frame_width": 400,
        "frame_height": 200,
        "class_id": 0,
        "confidence": 0.8,
        **dict(zip(RAW_CORNERS, corners)),
        **dict(zip(MEANS, (120.5, 129.5, 140.2))),
        "detected_at": datetime(2026, 4, 1, 0, 0, 0, 999_999),
        **changes,
    }


def make_arrow_table(rows, schema=STORED_SCHEMA):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema=STORED_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema=STORED_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def stringify_record(record):
    return {
        name: None if record[name] is None else str(record[name])
        for name in RECORD_COLUMNS
    }


def make_staging_df(spark, records):
    """Build a staging DataFrame of string columns, with ``line_id`` assigned in input order."""
    rows = (
        {"line_id": line_id, **stringify_record(record)}
        for line_id, record in enumerate(records)
    )
    return make_df(spark, rows, f"line_id long, {string_schema(RECORD_COLUMNS)}")


def to_csv_text(records, columns=RECORD_COLUMNS):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_csv(path, records, columns=RECORD_COLUMNS):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(to_csv_text(records, columns).encode())
    return str(path)
