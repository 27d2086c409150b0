"""Tests for staging CSVs, batch files and the incremental load."""

import csv
import gzip
import re
from urllib.parse import unquote

import pytest

from sightlake import runtime
from sightlake.plans.load import LoadReport, load_rows, load_staging
from sightlake.queries import warehouse as warehouse_queries
from sightlake.schema import RECORD_COLUMNS, MissingColumnsError
from sightlake.sources import batches, csv_files, staging
from sightlake.sources.ledger import Ledger
from sightlake.sources.stage import StageTable
from tests.support.compare import assert_matches_sql, assert_rows, values
from tests.support.rows import (
    EDGE_CASE_NAMES,
    detection,
    make_df,
    make_staging_df,
    write_csv,
)

EDGE_CASE_DETECTIONS = [
    detection(f" id,{n}", source_id=name) for n, name in enumerate(EDGE_CASE_NAMES)
]


def load(warehouse, path, **options):
    return load_staging(str(path), warehouse.stage, warehouse.ledger, **options)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_write_staging_overwrites_or_appends(spark, tmp_path):
    staging_dir = str(tmp_path / "staging")
    staging.write_staging(make_df(spark, [detection("old")]), staging_dir)
    staging.write_staging(make_df(spark, EDGE_CASE_DETECTIONS), staging_dir)
    appended_rows = [
        detection("new", source_id="", class_name="#N/A N/A", position_region=None)
    ]
    staging.write_staging(make_df(spark, appended_rows), staging_dir, append=True)
    assert_rows(
        staging.read_typed_staging(spark, staging_dir),
        EDGE_CASE_DETECTIONS + appended_rows,
    )

    staging.write_staging(make_df(spark, []), staging_dir)
    assert not list(tmp_path.rglob("*.csv"))
    assert staging.read_staging(spark, staging_dir).isEmpty()


def test_refuses_to_overwrite_unmanaged_paths(spark, tmp_path):
    (tmp_path / "holiday.png").write_text("keep me")
    spark.range(1).write.parquet(str(tmp_path / "table"))
    mtimes_before = get_file_mtimes(tmp_path)
    for write in (staging.write_staging, batches.write_batches):
        for target in (tmp_path, tmp_path / "holiday.png", tmp_path / "table"):
            with pytest.raises(FileExistsError):
                write(make_df(spark, EDGE_CASE_DETECTIONS), str(target))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("content", "verdict"),
    [
        (None, "no_file"),
        ("", "no_header"),
        ("\r\n\r\n", "no_header"),
        (
            "detection_id,SOURCE_ID,class_name\n1,2,3\n",
            "missing_columns confidence,source_id",
        ),
        ("detection_id,source_id,class_name,confidence\r\n", "no_rows"),
    ],
)
def test_validate_staging_reports_failure_reason(spark, tmp_path, content, verdict):
    if content is not None:
        (tmp_path / "in.csv").write_bytes(content.encode())
    with pytest.raises(staging.StagingError, match=f"{verdict}$"):
        staging.validate_staging(spark, str(tmp_path / "in.csv"))


def test_validate_staging_counts_records_not_lines(spark, tmp_path):
    assert staging.validate_staging(
        spark, write_csv(tmp_path / "in.csv", EDGE_CASE_DETECTIONS)
    ) == len(EDGE_CASE_DETECTIONS)


def test_deduplication_follows_file_order_across_splits(
    spark, warehouse, tmp_path, configured
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records = [detection(str(n // 7 % 40), frame_number=n) for n in range(600)]
    write_csv(tmp_path / "in" / "a.csv", records[:200])
    write_csv(tmp_path / "in" / "b.csv", records[200:])
    load(warehouse, tmp_path / "in")
    assert values(warehouse.stage.read(), "frame_number") == list(range(0, 280, 7))


def test_load_deduplicates_ids_and_is_idempotent(spark, warehouse, tmp_path):
    existing_rows = [detection("staged but never noted")]
    warehouse.stage.append(make_df(spark, existing_rows))
    warehouse.ledger.note(make_df(spark, [detection("noted")] * 2))
    dropped_rows = [
        detection("noted"),
        detection("null"),
        detection("flat", height=0),
        EDGE_CASE_DETECTIONS[0],
    ]
    path = write_csv(
        tmp_path / "in.csv",
        EDGE_CASE_DETECTIONS + existing_rows + dropped_rows,
        ["extra", *RECORD_COLUMNS[::-1]],
    )

    report = load(warehouse, path, batch_folder=str(tmp_path / "batches"))
    new_count = len(EDGE_CASE_DETECTIONS) + 1
    assert report == LoadReport(
        new_count + 4, 1, 1, 1, new_count + 1, 1, new_count, new_count, load_no=2
    )
    assert_rows(
        spark.table(warehouse.stage.table),
        existing_rows + EDGE_CASE_DETECTIONS + existing_rows,
    )
    assert_rows(
        warehouse.ledger.read(),
        [detection("noted")] * 2 + EDGE_CASE_DETECTIONS + existing_rows,
    )

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_report = load(warehouse, path, batch_folder=str(tmp_path / "batches"))
    assert (rerun_report.rows_new, rerun_report.load_no, get_file_mtimes(tmp_path)) == (
        0,
        None,
        mtimes_before,
    )


def test_rerun_writes_no_rows_to_scratch_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.ledger.note(make_df(spark, EDGE_CASE_DETECTIONS))
    row_counts, original_write = [], runtime.written

    def write_and_count(df, folder):
        row_counts.append((written_df := original_write(df, folder)).count())
        return written_df

    monkeypatch.setattr(runtime, "written", write_and_count)
    assert load(
        warehouse, write_csv(tmp_path / "in.csv", EDGE_CASE_DETECTIONS)
    ).rows_skipped == len(EDGE_CASE_DETECTIONS)
    assert row_counts == [0]


def test_load_does_not_shuffle_full_rows(warehouse, tmp_path, monkeypatch, capsys):
    original_write = runtime.written
    original_append = StageTable.append
    monkeypatch.setattr(
        runtime,
        "written",
        lambda df, folder: df.explain() or original_write(df, folder),
    )
    monkeypatch.setattr(
        StageTable, "append", lambda *args: args[1].explain() or original_append(*args)
    )
    load(warehouse, write_csv(tmp_path / "in.csv", EDGE_CASE_DETECTIONS * 2))
    plans = capsys.readouterr().out
    partial_aggregates = re.findall(r"partial_min_by.*", plans)
    assert partial_aggregates and not any(
        "class_id" in aggregate for aggregate in partial_aggregates
    )
    assert re.findall(r"(\w+Join) .*LeftSemi", plans) == ["BroadcastHashJoin"]
    assert_rows(warehouse.stage.read(), EDGE_CASE_DETECTIONS)


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_selects_rows_by_file_position(spark, monkeypatch, configured, broadcast_bytes):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(210_000).selectExpr(
        "id",
        "IF(id % 3 = 0, 'a', 'b') AS _file",
        "id div 3 + shiftleft(id % 3 div 2, 33) AS _row",
    )
    selected_df = df.filter(
        "id < 600 OR id BETWEEN 98300 AND 98310 OR id < 200000 AND xxhash64(id) % 7 = 0"
    )
    with runtime.scratch_tables(spark, "places") as materialize:
        assert values(csv_files.rows_at(df, selected_df, materialize), "id") == values(
            selected_df, "id"
        )


def test_stage_appends_gzip_csv_alongside_uncompressed_files(
    spark, warehouse, tmp_path
):
    make_df(spark, [detection("plain")]).write.insertInto(warehouse.stage.table)
    warehouse.stage.append(make_df(spark, [detection("packed")]).coalesce(1))
    (part_file,) = tmp_path.rglob("load-*/part-*")
    with gzip.open(part_file, "rt", newline="") as file:
        assert [(len(record), record[0]) for record in csv.reader(file)] == [
            (35, "packed")
        ]
    assert_rows(
        spark.table(warehouse.stage.table), [detection("plain"), detection("packed")]
    )


def test_ledger_compacts_without_data_loss_after_failed_replace(spark, warehouse):
    ledger = warehouse.ledger
    for detection_ids in ("cb", "ba", "d"):
        ledger.note(make_df(spark, map(detection, detection_ids)))
    with pytest.raises(Exception, match="lost"):
        ledger.replace(ledger.read().filter("raise_error('lost') IS NULL"))
    ledger.compact()
    assert [row.detection_id for row in ledger.read().collect()] == list("abcd")
    assert len(ledger.read().inputFiles()) == 1


def test_small_batch_is_deduplicated_against_large_ledger(spark, warehouse):
    warehouse.ledger.note(spark.range(1000).selectExpr("string(id) AS detection_id"))
    staging_df = make_staging_df(spark, [detection("999"), detection("1000")])
    load_rows(staging_df, ["line_id"], warehouse.stage, warehouse.ledger, few_rows=True)
    assert values(warehouse.stage.read(), "detection_id") == ["1000"]


def test_dry_run_only_overwrites_batch_files(spark, warehouse, tmp_path):
    batch_dir = tmp_path / "batches"
    batches.write_batches(
        make_df(spark, [detection("stale", source_id="stale")]), str(batch_dir)
    )
    path = write_csv(tmp_path / "in.csv", EDGE_CASE_DETECTIONS)
    load(warehouse, path, batch_folder=str(batch_dir), dry_run=True)
    assert warehouse.stage.read().isEmpty() and warehouse.ledger.read().isEmpty()

    batches_df = batches.read_batches(spark, str(batch_dir))
    assert_rows(
        batches_df,
        EDGE_CASE_DETECTIONS,
        ignore=["batch_name", "file_path", "file_size"],
    )
    files = {unquote(file.name): file for file in batch_dir.rglob("*.csv")}
    assert (
        "batch_video_andén_倉庫.png_10_20.csv" in files
        and len(files) == len(EDGE_CASE_DETECTIONS) - 1
    )
    with files["batch_video_a_b.mp4_10_20.csv"].open(newline="") as shared_file:
        assert sorted((len(r), r[2]) for r in csv.reader(shared_file)) == [
            (35, "a b.mp4"),
            (35, "a_b.mp4"),
        ]


def test_invalid_input_fails_before_any_write(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(warehouse, tmp_path / "absent.csv")
    with pytest.raises(MissingColumnsError, match="detection_id, source_type"):
        load(
            warehouse,
            write_csv(tmp_path / "in.csv", EDGE_CASE_DETECTIONS, RECORD_COLUMNS[2:]),
        )
    assert warehouse.stage.read().isEmpty()


def test_load_recovers_from_failure_before_ledger_update(
    spark, warehouse, tmp_path, monkeypatch
):
    path = write_csv(tmp_path / "in.csv", [detection("a"), detection("b")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Ledger, "note", lambda *_: 1 / 0)
        load(warehouse, path)
    assert warehouse.ledger.read().isEmpty()

    assert load(warehouse, path).rows_skipped == 2
    assert values(warehouse.stage.read(), "detection_id") == ["a", "b"]
    assert values(warehouse.ledger.read(), "detection_id") == ["a", "b"]


def test_load_can_be_retried_after_failed_stage_commit(
    spark, warehouse, tmp_path, monkeypatch
):
    path = write_csv(tmp_path / "in.csv", [detection("a"), detection("b")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "sightlake.sources.filesystem.FolderSeries.commit", lambda *_: 1 / 0
        )
        load(warehouse, path)
    spark.catalog.refreshTable(warehouse.stage.table)
    assert (
        warehouse.stage.read().isEmpty()
        and spark.table(warehouse.stage.table).isEmpty()
    )
    assert load(warehouse, path).rows_new == 2
    assert values(warehouse.stage.read(), "detection_id") == ["a", "b"]


def test_stage_inventory(spark, data_dir, tmp_path):
    inventory_df = warehouse_queries.stage_inventory(spark, data_dir)
    sql = f"""
        SELECT {warehouse_queries.BATCH_NAME_SQL} AS batch_name, count(*) AS records
        FROM stage_objects GROUP BY ALL
    """
    assert_matches_sql(
        inventory_df.filter("size_bytes > 70 * records").drop("size_bytes"),
        data_dir,
        sql,
    )
    assert batches.batch_inventory(spark, str(tmp_path / "absent")).isEmpty()


def test_inventory_includes_misnamed_and_empty_files(spark, tmp_path):
    batches.write_batches(make_df(spark, [detection("a")]), str(tmp_path))
    (batch_file,) = tmp_path.rglob("batch_*")
    (batch_file.parent / "batch_copy.csv").write_bytes(batch_file.read_bytes())
    (batch_file.parent / "batch_empty.csv").touch()
    assert values(
        batches.batch_inventory(spark, str(tmp_path)), "batch_name", "records"
    ) == [
        ("batch_copy.csv", 1),
        ("batch_empty.csv", 0),
        ("batch_video_yard.avi_10_20.csv", 1),
    ]
