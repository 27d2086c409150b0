"""Tests for parsing CSV and JSON content stored in a table, using Python's parsers as the reference."""

import csv
import io
import json
import random
from collections import Counter

from sightlake.functions import csv_text
from sightlake.functions.parsing import NULL_MARKERS
from sightlake.operators import cleaning, staging_files
from sightlake.queries import staging, warehouse
from sightlake.schema import RECORD_COLUMNS
from sightlake.sources.ledger import CHECKPOINT_KEY, Ledger
from tests.support import rows
from tests.support.compare import assert_rows, collect_dicts, read_table_rows, values

FILE_SCHEMA = "file_path string, content string"


def split(content):
    # Mask lone carriage returns, which the csv module would treat as record terminators.
    masked = (content or "").replace("\r", "§").replace("§\n", "\r\n")
    reader = csv.reader(io.StringIO(masked, newline=""))
    return [
        [field.replace("§", "\r") for field in record] for record in reader if record
    ]


def reference_scan(files):
    for file in files:
        header, *records = split(file["content"]) or [[]]
        if set(header) >= set(RECORD_COLUMNS):
            for record_no, record in enumerate(records, 1):
                padded = [None if field in NULL_MARKERS else field for field in record]
                padded += [None] * len(header)
                fields_by_name = {
                    name: padded[header.index(name)] for name in RECORD_COLUMNS
                }
                yield {
                    "file_path": file["file_path"],
                    "record_no": record_no,
                    **fields_by_name,
                }


def test_parser_matches_csv_module_on_random_input(spark):
    # Fuzz the parser with synthetic sequences of characters that affect CSV parsing.
    rng = random.Random(5)
    tokens = ['"', '"', ",", ",", "\n", "\r\n", "\r", "a", " ", "\\", "ñ", " "]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(4000)]
    texts.append('"' + 'x""\n' * 30_000 + '",' + "y," * 30_000)
    parsed_df = rows.make_df(
        spark, ({"text": text} for text in texts), "text string"
    ).selectExpr(
        "text",
        f"transform({csv_text.records('text')}, line -> {csv_text.split_fields('line')}) AS records",
        f"{csv_text.first_record('text')} = coalesce(get({csv_text.records('text')}, 0), '') AS same",
    )
    for row in collect_dicts(parsed_df):
        assert (row["records"], row["same"]) == (split(row["text"]), True), repr(
            row["text"]
        )


def test_columns_are_resolved_by_name(spark):
    header = ",".join(["extra", *reversed(RECORD_COLUMNS), "has_cellphone"])
    records = [
        rows.detection(str(n), source_id=name)
        for n, name in enumerate(rows.EDGE_CASE_NAMES)
    ]
    files = [
        {
            "file_path": "short",
            "content": f'\n{header}\r\nx,"NA", 1\n\n{"v," * 50}\nx,"open\nend',
        },
        {"file_path": "quoted", "content": rows.to_csv_text(records)},
        {"file_path": "upper", "content": rows.to_csv_text(records).upper()},
    ]
    assert_rows(
        staging_files.read_records(rows.make_df(spark, files, FILE_SCHEMA)),
        reference_scan(files),
    )


def test_staging_csv_scan(spark, data_dir, caplog):
    assert_rows(
        staging.staging_csv_scan(spark, data_dir),
        reference_scan(read_table_rows(data_dir, "staging_files")),
    )
    assert "Refused" in caplog.text


def test_load_station_files(spark, data_dir):
    files = sorted(
        read_table_rows(data_dir, "staging_files"), key=lambda file: file["file_path"]
    )
    cleaned_df = cleaning.clean_detections(
        rows.make_staging_df(spark, reference_scan(files)), ["line_id"]
    )
    loaded_ids = {
        row["detection_id"] for row in read_table_rows(data_dir, "loaded_ids")
    }
    expected = [
        row
        for row in collect_dicts(cleaned_df)
        if row["detection_id"] not in loaded_ids
    ]
    assert_rows(warehouse.load_station_files(spark, data_dir), expected)


def test_require_columns(spark, data_dir):
    def validate_header(file):
        missing = sorted(set(RECORD_COLUMNS).difference(*split(file["content"])[:1]))
        details = {"missing_count": len(missing), "missing_columns": ",".join(missing)}
        return {**file, **details, "accepted": not missing}

    expected = map(validate_header, read_table_rows(data_dir, "staging_files"))
    assert_rows(staging.require_columns(spark, data_dir), expected)


def test_validate_staging_files(spark, data_dir):
    def validate_content(content):
        records = split(content)
        if not records:
            return {"verdict": "no_file" if content is None else "no_header"}
        if missing := sorted(
            set(staging_files.REQUIRED_COLUMNS).difference(records[0])
        ):
            return {"verdict": "missing_columns", "missing_columns": ",".join(missing)}
        if len(records) == 1:
            return {"verdict": "no_rows"}
        return {"verdict": "ok", "data_rows": len(records) - 1}

    expected = [
        {
            **file,
            "missing_columns": None,
            "data_rows": None,
            **validate_content(file["content"]),
        }
        for file in read_table_rows(data_dir, "staging_files")
    ]
    assert len({row["verdict"] for row in expected}) == 5
    assert_rows(staging.validate_staging_files(spark, data_dir), expected)


def parse_processed_ids(content):
    try:
        ids = json.loads(content, parse_constant=int)[CHECKPOINT_KEY]
    except (TypeError, ValueError, KeyError):
        return set()
    return (
        {item for item in ids if isinstance(item, str)}
        if isinstance(ids, list)
        else set()
    )


def test_checkpoint_import(spark, data_dir):
    loaded_ids = {
        row["detection_id"] for row in read_table_rows(data_dir, "loaded_ids")
    }
    files = read_table_rows(data_dir, "checkpoint_files")
    file_counts = Counter(
        key for file in files for key in parse_processed_ids(file["content"])
    )
    expected = [
        {
            "detection_id": key,
            "is_new": key not in loaded_ids,
            "files": file_counts[key],
        }
        for key in loaded_ids | set(file_counts)
    ]
    assert_rows(warehouse.checkpoint_import(spark, data_dir), expected)


def test_checkpoint_import_is_idempotent(spark, tmp_path, caplog):
    # The second file is intentionally truncated.
    contents = {
        "good": json.dumps({CHECKPOINT_KEY: ["a", "b"]}),
        "cut": '{"a',
        "absent": None,
    }
    files_df = spark.createDataFrame(list(contents.items()), FILE_SCHEMA)
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    assert values(ledger.import_checkpoints(files_df), "is_new") == [True, True]
    assert values(ledger.import_checkpoints(files_df), "is_new") == [False, False]
    assert values(ledger.read(), "detection_id") == ["a", "b"]
    assert "1 corrupt checkpoint files, such as cut" in caplog.text
