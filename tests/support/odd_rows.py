"""Helpers for adding synthetic edge-case and malformed rows to the test tables."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sightlake.schema import RECORD_TYPES, STORED_TYPES
from tests.support import media
from tests.support.rows import EDGE_CASE_NAMES

INTS = [0, 1, -1, 7, 2**31 - 1, -(2**31), 46_341, 65_536]
DOUBLES = [
    0.0,
    -1.5,
    0.5,
    2.5,
    0.35,
    0.615,
    255.0,
    255.4,
    3e9,
    -3e9,
    math.nan,
    math.inf,
    -math.inf,
]
TEXTS = [
    *EDGE_CASE_NAMES,
    "",
    "NA",
    "none",
    "image",
    "video",
    "person",
    "Person",
    "a/b//",
    "/",
]
NUMBER_TEXTS = [
    None,
    "",
    "NaN",
    "nan",
    "NAN",
    "1.",
    ".5",
    ".",
    "+7",
    "-0.1",
    "\t42\n",
    "4 2",
    "1e2",
    "1E-2",
    "1e",
    "1d",
    "1f",
    "0x1p3",
    "1_000",
    "١٢",
    "12\x01",
    "inf",
    "-Infinity",
    "+INF",
    "infinit",
    "--1",
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "2147483639.5",
    "1e300",
]
FLAG_TEXTS = [None, "tRuE", "SÍ", "si\u0301", " yes", "1", "1.0", "y"]
DATES = [
    None,
    "2026-03-01 10:00:00",
    "2026-03-01T10:00:00",
    "9/3/26",
    "\U0001f4f7",
    "\uff5e",
]

_VALUES_BY_TYPE = {
    "int": INTS,
    "bigint": INTS,
    "double": DOUBLES,
    "string": TEXTS,
    "boolean": [True, False],
}
_STORED_VALUES = {
    name: _VALUES_BY_TYPE[dtype]
    for name, dtype in STORED_TYPES.items()
    if name != "detection_id"
}
_STORED_VALUES |= {
    "ingestion_date": DATES,
    "position_region": [None, ""],
    "dominant_color_name": [None],
}
_STAGING_VALUES_BY_TYPE = {"string": [None, *TEXTS], "boolean": FLAG_TEXTS}
_BOX_VALUES = dict.fromkeys(("confidence", "x1", "y1", "x2", "y2"), DOUBLES) | {
    "class_id": [-1, 2**40]
}

# Table name -> (edge-case values to sample for each column, unique key column).
_VALUE_POOLS = {
    "final_objects": (_STORED_VALUES, "detection_id"),
    "stage_objects": (_STORED_VALUES, None),
    "staging_rows": (
        {
            c: _STAGING_VALUES_BY_TYPE.get(t, NUMBER_TEXTS)
            for c, t in RECORD_TYPES.items()
        },
        "line_id",
    ),
    "camera_boxes": (_BOX_VALUES, "box_id"),
    "camera_frames": (
        {
            "frame_width": INTS,
            "frame_height": INTS,
            "pixels": [None, b""],
            "fps": DOUBLES,
        }
        | {"frame_number": INTS, "camera_index": [-1, 2**40]},
        "frame_id",
    ),
    "raw_boxes": (
        _BOX_VALUES
        | dict.fromkeys(("fps", "mean_r", "mean_b"), [None, *DOUBLES])
        | dict.fromkeys(("frame_number", "frame_width", "frame_height"), INTS)
        | dict.fromkeys(("source_type", "source_path"), TEXTS)
        | {"detected_at": [datetime(2026, 3, 8, 2, 30, 59, 999_999)]},
        "box_id",
    ),
    "order_lines": (
        dict.fromkeys(("status", "productline", "country", "dealsize"), [None, *TEXTS])
        | {
            "sales": [None, 0.005, 1.005, 0.0049, *DOUBLES],
            "ordernumber": [None],
            "year_id": [None],
        },
        None,
    ),
}

_PICTURE = media.make_scene(
    (media.PERSON, (2, 2, 9, 20)), (media.BACKPACK, (5, 5, 12, 9))
)
_VIDEO = media.encode_avi(media.make_walking_person_frames(12), 30_000, 1001)
_PROCESSED_IDS_TEMPLATE = '{"processed_detection_ids": %s}'
_FILES = {
    "media_files": {
        "images/.png": media.png(_PICTURE),
        "images/..png": media.png(_PICTURE),
        'images/_hidden, "odd".JPeG': media.bmp(_PICTURE),
        "images/video inside.png": _VIDEO,
        "images/newline.png\n": media.png(_PICTURE),
        "Images/other folder.png": media.png(_PICTURE),
        "videos/twin.avi": _VIDEO,
        "videos/twin.MOV": _VIDEO[:-1],
        "videos/no frame.mkv": _VIDEO[:400],
        "videos/no rate.webm": media.encode_avi(
            media.make_walking_person_frames(6), 25, 0
        ),
        "videos/picture inside.mp4": media.png(_PICTURE),
    },
    "checkpoint_files": {
        "mixed.json": _PROCESSED_IDS_TEMPLATE
        % r'["a", "a", 1, null, ["b"], {"c": 1}, true, "", "\u00f1 \"x\""]',
        "trailing.json": _PROCESSED_IDS_TEMPLATE % '["d"]' + " x",
        "twice.json": _PROCESSED_IDS_TEMPLATE % '["e"]'
        + ","
        + _PROCESSED_IDS_TEMPLATE % '["f"]',
        "closed early.json": _PROCESSED_IDS_TEMPLATE % '["g"]' + '],"end":"0"}',
        "comma.json": _PROCESSED_IDS_TEMPLATE % '["h",]',
        "not a number.json": _PROCESSED_IDS_TEMPLATE % '["i", NaN]',
        "no list.json": _PROCESSED_IDS_TEMPLATE % '"j"',
        "in a list.json": "[" + _PROCESSED_IDS_TEMPLATE % '["k"]' + "]",
        "spaced.json": " \n"
        + _PROCESSED_IDS_TEMPLATE % '["a", "l"], "other": {"deep": [1]}'
        + "\r\n",
    },
}


def copy_tables_with_edge_cases(source_dir, target_dir, num_edge_cases=600):
    """Copy the detection and sales tables to ``target_dir``, adding edge-case rows."""
    rng = random.Random(7)
    for name in (
        *_VALUE_POOLS,
        *_FILES,
        "model_classes",
        "loaded_ids",
        "staging_files",
    ):
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        rows = table.to_pylist()
        if name in _VALUE_POOLS:
            sampled_rows = rng.choices(rows, k=num_edge_cases)
            rows += [
                _mutate_row(row, n, *_VALUE_POOLS[name], rng)
                for n, row in enumerate(sampled_rows)
            ]
        files = _FILES.get(name, {})
        rows += [
            {**rows[0], "file_path": path, "content": files[path]} for path in files
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _mutate_row(row, index, value_pools, key_column, rng):
    changes = {
        name: rng.choice(value_pools[name])
        for name in rng.sample(list(value_pools), index % 4)
    }
    if key_column:
        changes[key_column] = (
            f"odd {index}"
            if key_column == "detection_id"
            else (-1) ** index * 10**15 + index
        )
    return row | changes
