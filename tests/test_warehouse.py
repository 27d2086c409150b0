"""Tests for catalog tables, merges and the flows that orchestrate the jobs."""

import os
from dataclasses import replace

import pytest

from sightlake.functions.expressions import with_sql_columns
from sightlake.operators import merging
from sightlake.plans import flows, merge, report
from sightlake.plans.repair import repair_ledger
from sightlake.plans.sync import sync_media
from sightlake.schema import MissingColumnsError
from sightlake.sources.annotations import AnnotationStore
from sightlake.sources.batches import batch_contents
from sightlake.sources.media import media_from_folders
from sightlake.sources.staging import StagingError, read_typed_staging
from sightlake.sources.warehouse import Warehouse
from tests.support import media
from tests.support.compare import assert_rows, values
from tests.support.rows import detection, make_df, write_csv


def ids(spark, table):
    return values(spark.table(table), "detection_id")


def test_reopening_warehouse_preserves_tables_and_rows(spark, warehouse):
    warehouse.stage.append(make_df(spark, [detection("staged")]))
    warehouse.final.append(make_df(spark, [detection("stored")]))
    reopened = Warehouse.open(spark, warehouse.root, warehouse.names)
    new_names = replace(
        warehouse.names, database=f"{warehouse.names.database}_new_session"
    )
    for instance in (reopened, Warehouse.open(spark, warehouse.root, new_names)):
        assert instance.tables() == ["final_objects", "stage_objects"]
        assert ids(spark, instance.stage.table) + ids(spark, instance.final_table) == [
            "staged",
            "stored",
        ]


def test_open_rejects_tables_owned_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="not part of the warehouse"):
        Warehouse.open(spark, str(tmp_path / "other"), warehouse.names)


def test_published_view_reflects_stage_table(spark, warehouse):
    spark.sql(f"CREATE VIEW {warehouse.published_view} AS SELECT 1 AS earlier")
    assert warehouse.publish().isEmpty()
    warehouse.stage.append(make_df(spark, [detection("a")] * 2))
    assert_rows(spark.table(warehouse.published_view), [detection("a")] * 2)


def stored_files(warehouse):
    return set(warehouse.final.read().inputFiles())


def test_merge_is_idempotent_and_preserves_stage(spark, warehouse):
    stored = [detection("kept"), detection("changed")]
    staged = [detection("changed", confidence=0.1), detection("added")]
    warehouse.final.append(make_df(spark, stored))
    warehouse.stage.append(make_df(spark, staged))
    assert_rows(merge.merge_stage(warehouse), stored[:1] + staged)
    files_after_merge = stored_files(warehouse)
    merge.merge_rows(warehouse, warehouse.stage.read())
    assert stored_files(warehouse) == files_after_merge
    assert_rows(warehouse.stage.read(), staged)


def test_merge_rewrites_only_changed_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr("sightlake.sources.final.ROWS_PER_PART", 10)
    stored = [detection(str(n), source_id=f"{n}.avi") for n in range(40)]
    warehouse.final.append(make_df(spark, stored))
    initial_files = stored_files(warehouse)
    merge.merge_rows(
        warehouse,
        make_df(spark, [detection("new"), detection("1", ingestion_date="2000")]),
    )
    assert len(initial_files) == 4 and initial_files < stored_files(warehouse)

    updated_row = detection("0", source_id="elsewhere.avi")
    merge.merge_rows(warehouse, make_df(spark, [updated_row]))
    assert len(initial_files - stored_files(warehouse)) == 1
    assert_rows(
        spark.table(warehouse.final_table), [updated_row, detection("new"), *stored[1:]]
    )


def test_merge_compares_only_ids_with_multiple_versions(spark, warehouse, monkeypatch):
    compared_ids = []
    original_latest_versions = merging.latest_versions

    def spy_latest_versions(staged_df):
        compared_ids.extend(values(staged_df, "detection_id"))
        return original_latest_versions(staged_df)

    monkeypatch.setattr(merging, "latest_versions", spy_latest_versions)
    warehouse.final.append(make_df(spark, [detection("kept"), detection("changed")]))
    latest_rows = [
        detection(name, ingestion_date="2027")
        for name in ("changed", "twice", *"abcdef")
    ]
    merge.merge_rows(warehouse, make_df(spark, [detection("twice"), *latest_rows]))
    assert compared_ids == ["changed", "twice", "twice"]
    assert_rows(spark.table(warehouse.final_table), [detection("kept"), *latest_rows])


def test_id_filter_false_positives_do_not_affect_merge(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        "sightlake.operators.id_filter._WORD", "bigint(isnull(detection_id))"
    )
    stored = [detection(str(n)) for n in range(100)]
    staged = [
        detection(str(n), ingestion_date="2000" if n < 70 else "2027")
        for n in range(60, 160)
    ]
    warehouse.final.append(make_df(spark, stored))
    merge.merge_rows(warehouse, make_df(spark, staged + staged[-5:]))
    assert_rows(spark.table(warehouse.final_table), stored[:70] + staged[10:])


def test_append_preserves_input_partitioning(spark, warehouse, monkeypatch):
    monkeypatch.setattr("sightlake.sources.final.ROWS_PER_PART", 10)
    rows_by_task = [
        [detection(f"{task}{n}", source_id=f"{n}.avi") for n in range(10)]
        for task in "ab"
    ]
    first_df, second_df = (make_df(spark, rows).coalesce(1) for rows in rows_by_task)
    warehouse.final.append(
        spark.createDataFrame(first_df.rdd.union(second_df.rdd), first_df.schema)
    )
    for partition, rows in zip(
        sorted(warehouse.final.parts()), rows_by_task, strict=True
    ):
        assert_rows(warehouse.final.read([partition]).drop("generation", "part"), rows)


def test_small_files_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr("sightlake.sources.final._OPEN_FILES", 2)
    for name in "abc":
        warehouse.final.append(make_df(spark, [detection(name)]))
    assert len(stored_files(warehouse)) == 1 and ids(
        spark, warehouse.final_table
    ) == list("abc")


def test_incremental_merge_matches_full_merge(spark, warehouse):
    initial_rows = [detection("tied", dom_r=9), detection("outdone", dom_r=1)]
    warehouse.stage.append(make_df(spark, initial_rows))
    merge.merge_stage(warehouse)
    assert warehouse.final.merged_loads(warehouse.generation).latest() == 1

    incremental_rows = [
        detection("tied", dom_r=5),
        detection("outdone", dom_r=5),
        detection("by SQL"),
    ]
    warehouse.stage.append(make_df(spark, incremental_rows[:2]))
    make_df(spark, incremental_rows[2:]).write.insertInto(warehouse.stage.table)
    assert_rows(warehouse.stage.read(after=1), incremental_rows)
    assert_rows(merge.merge_stage(warehouse), initial_rows[:1] + incremental_rows[1:])

    # Once the old stage is replaced, its rows rank as stored rows and lose ties to newly staged rows.
    new_generation = warehouse.next_generation()
    new_generation.stage.append(make_df(spark, incremental_rows[:1]))
    new_generation.activate()
    assert_rows(merge.merge_stage(new_generation), incremental_rows)


def test_final_table_is_readable_after_interrupted_merge(spark, warehouse, tmp_path):
    warehouse.final.append(make_df(spark, [detection("stored")]))
    with pytest.raises(Exception, match="lost"):
        warehouse.final.update(
            with_sql_columns(warehouse.final.read(), dom_r="int(raise_error('lost'))"),
            [0],
        )
    warehouse.declare()
    assert ids(spark, warehouse.final_table) == ["stored"]

    # Simulate Spark failing after deleting a partition but before moving its replacement into place.
    (partition_dir,) = tmp_path.glob("*/final/part=0")
    (partition_dir.parent / ".spark-staging-1").mkdir()
    partition_dir.rename(partition_dir.parent / ".spark-staging-1" / partition_dir.name)
    warehouse.declare()
    assert ids(spark, warehouse.final_table) == ["stored"]
    warehouse.stage.append(make_df(spark, [detection("added")]))
    assert values(merge.merge_stage(warehouse), "detection_id") == ["added", "stored"]


def test_merge_runs_after_empty_load_but_not_after_failed_load(
    spark, warehouse, tmp_path
):
    warehouse.stage.append(make_df(spark, [detection("staged")]))
    with pytest.raises(MissingColumnsError):
        flows.load_and_merge(
            warehouse, write_csv(tmp_path / "narrow.csv", [], ["detection_id"])
        )
    assert ids(spark, warehouse.final_table) == []
    flows.load_and_merge(warehouse, write_csv(tmp_path / "header only.csv", []))
    assert ids(spark, warehouse.final_table) == ["staged"]


@pytest.fixture
def folders(spark, tmp_path):
    files = {
        "images/empty room.png": media.png(media.make_scene()),
        "videos/walk.avi": media.encode_avi(
            media.make_walking_person_frames(11), rate=1
        ),
    }
    media.write_files(tmp_path, files)
    return media_from_folders(spark, str(tmp_path / "images"), str(tmp_path / "videos"))


def test_full_refresh_replaces_load_state_atomically(
    spark, warehouse, folders, settings
):
    warehouse.stage.append(make_df(spark, [detection("earlier")]), warehouse.ledger)
    warehouse.publish()
    with pytest.raises(StagingError):
        flows.run_full_refresh(warehouse, folders, settings, ["images"])
    assert ids(spark, warehouse.published_view) == ["earlier"]
    assert Warehouse.open(spark, warehouse.root, warehouse.names) == warehouse

    refreshed = flows.run_full_refresh(warehouse, folders, settings)
    assert Warehouse.open(spark, warehouse.root, warehouse.names) == refreshed
    assert values(spark.table(refreshed.published_view), "frame_number") == [0, 5, 10]
    assert values(refreshed.ledger.read(), "detection_id") == ids(
        spark, refreshed.published_view
    )
    assert values(batch_contents(spark, refreshed.batch_folder), "batch_rows") == [1, 2]
    assert AnnotationStore(spark, refreshed.annotated_folder).read().count() == 4
    assert spark.read.parquet(f"{refreshed.report_folder}/*/preview").count() == 3


def test_demo_fails_with_too_few_files(warehouse, folders, settings):
    with pytest.raises(ValueError, match="needs 2 video files, but found 1"):
        flows.run_demo(warehouse, folders, settings, images=1)


def test_run_report_retains_history_and_counts_missing_staging_as_zero(
    spark, warehouse, folders
):
    for _ in range(2):
        metrics_df = report.report_run(warehouse, folders)
    assert values(metrics_df, "line_no", "label", "total") == [
        (1, "staging_rows", 0),
        (2, "sources", 0),
        (3, "stage_rows", 0),
        (4, "images", 1),
        (5, "videos", 1),
    ]
    assert spark.read.parquet(f"{warehouse.report_folder}/*/figures").count() == 10
    assert (
        values(
            report.read_run_history(spark, warehouse.report_folder), "images", "model"
        )
        == [(1, None)] * 2
    )


def test_repair_reconciles_ledger_with_stored_ids(spark, warehouse):
    warehouse.stage.append(make_df(spark, map(detection, ["staged", "both", "both"])))
    warehouse.final.append(make_df(spark, map(detection, ["both"])))
    warehouse.ledger.note(make_df(spark, map(detection, ["both", "both", "Staged"])))
    assert sorted(repair_ledger(warehouse).collect()) == [
        ("Staged", "removed", 1, 0),
        ("both", "kept", 2, 1),
        ("staged", "added", 0, 1),
    ]
    assert sorted(repair_ledger(warehouse).collect()) == [
        ("both", "kept", 1, 1),
        ("staged", "kept", 1, 1),
    ]


def test_sync_applies_file_changes_and_merge_does_not_restore_deleted_rows(
    spark, warehouse, tmp_path, settings
):
    def run_sync(folder, box_sizes):
        for file_name, size in box_sizes.items():
            image = media.make_scene((media.PERSON, (0, 0, size, size)), width=size + 9)
            media.write_files(tmp_path / folder, {file_name: media.bmp(image)})
            os.utime(tmp_path / folder / file_name, (0, 0))
        changes_df = sync_media(
            warehouse, media_from_folders(spark, str(tmp_path / folder), None), settings
        )
        return sorted(changes_df.drop("source_type").collect())

    run_sync("before", {"gone.bmp": 2, "same.bmp": 3, "swapped.bmp": 4})
    new_sizes = {"new.bmp": 5, "same.bmp": 3, "swapped.bmp": 8}
    assert run_sync("after", new_sizes) == [
        ("gone.bmp", "removed", 1, 0, 0),
        ("new.bmp", "added", 0, 1, 25),
        ("same.bmp", "unchanged", 1, 1, 9),
        ("swapped.bmp", "replaced", 1, 1, 64),
    ]
    assert values(read_typed_staging(spark, warehouse.staging_folder), "source_id") == [
        "new.bmp",
        "swapped.bmp",
    ]
    assert values(warehouse.ledger.read(), "detection_id") == ids(
        spark, warehouse.final_table
    )

    synced_files = stored_files(warehouse)
    merge.merge_rows(warehouse, warehouse.stage.read())
    assert {row.change for row in run_sync("after", new_sizes)} == {
        "unchanged"
    } and stored_files(warehouse) == synced_files
    assert {row.change for row in run_sync("nothing", {})} == {"removed"}
    assert not ids(spark, warehouse.final_table)
