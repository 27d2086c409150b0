"""Test that CSV files yield the same records when read whole or in splits, alone or from a directory."""

import csv
import io
import random

import pytest

from sightlake.plans.load import load_staging
from sightlake.schema import RECORD_COLUMNS, MissingColumnsError
from sightlake.sources.csv_files import FILE_ORDER, CsvFiles
from sightlake.sources.staging import StagingError, validate_staging
from tests.support.compare import assert_rows, values
from tests.support.media import write_files
from tests.support.rows import to_csv_text, detection, write_csv

SPLIT_CONFIGS = {
    "whole": {},
    "split": {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    },
}


def reference_records(text, columns):
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    padded = (record + [None] * len(header) for record in records)
    return [tuple(record[header.index(name)] for name in columns) for record in padded]


@pytest.mark.parametrize("splits", SPLIT_CONFIGS)
def test_parsing_matches_stdlib_csv(spark, tmp_path, configured, splits):
    configured(SPLIT_CONFIGS[splits])
    rng = random.Random(0)
    tokens = ['"', '""', ",", ',"', "\n", "\r\n", " ", "é", '12" pizza']
    texts = {
        "0.csv": 'a,b\n12" pizza,"two\n14"" lines",x"\n   \r\n"crlf\r\nkept",\r\n',
        "1.csv": '\r\n"tall\nheader",b,A,a,a\r\n1,2,3,4,5\r\na,b',
        "2.csv": 'b,a\nlong,"'
        + "a field across many splits\n\n" * 30
        + '"\nlast,row\n',
        **{
            f"3{n}.csv": "a,b\n" + "".join(rng.choices(tokens, k=300)) + "end"
            for n in range(4)
        },
        "_hidden.csv": 'a,b\n"read\nby a task",too\n',
    }
    input_dir = tmp_path / "in"
    write_files(input_dir, {name: text.encode() for name, text in texts.items()})

    def read_records(path):
        rows = CsvFiles.read(spark, str(path)).columns(["a", "b"]).collect()
        return [
            row[:2]
            for row in sorted(rows, key=lambda row: [row[name] for name in FILE_ORDER])
        ]

    assert read_records(input_dir) == [
        record for text in texts.values() for record in reference_records(text, "ab")
    ]
    assert read_records(input_dir / "0.csv") == reference_records(texts["0.csv"], "ab")


def test_ignores_extra_columns_and_uses_first_duplicate_column(
    spark, warehouse, tmp_path
):
    header, record = to_csv_text([detection("a")]).splitlines()
    write_files(
        tmp_path,
        {"in/a.csv": f"CONFIDENCE,{header},confidence\n9,{record},9\n".encode()},
    )
    write_csv(tmp_path / "in" / "b.csv", [detection("b")], RECORD_COLUMNS[::-1])
    assert validate_staging(spark, str(tmp_path / "in")) == 2
    load_staging(str(tmp_path / "in"), warehouse.stage, warehouse.ledger)
    assert_rows(warehouse.stage.read(), [detection("a"), detection("b")])


def test_missing_columns_fail_load_unless_skipping_is_enabled(
    warehouse, tmp_path, caplog
):
    write_csv(tmp_path / "in" / "a.csv", [detection("a")])
    write_csv(tmp_path / "in" / "narrow.csv", [detection("b")], RECORD_COLUMNS[:-1])
    with pytest.raises(MissingColumnsError, match="nearby_objects_count"):
        load_staging(str(tmp_path / "in"), warehouse.stage, warehouse.ledger)
    load_staging(
        str(tmp_path / "in"), warehouse.stage, warehouse.ledger, skip_refused=True
    )
    assert (
        values(warehouse.stage.read(), "detection_id") == ["a"]
        and "narrow.csv" in caplog.text
    )


@pytest.mark.parametrize(
    ("content", "verdict"), [("", "no_header"), (to_csv_text([]), "no_rows")]
)
def test_validate_staging_checks_every_file(spark, tmp_path, content, verdict):
    write_files(
        tmp_path,
        {
            "good é%.csv": to_csv_text([detection("a")]).encode(),
            "other.csv": content.encode(),
        },
    )
    with pytest.raises(StagingError, match=f"other.csv does not pass: {verdict}"):
        validate_staging(spark, str(tmp_path))
