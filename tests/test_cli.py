"""End-to-end CLI tests, from media ingestion to reporting."""

import json
import uuid

import pytest

from sightlake import cli
from sightlake.schema import CAMERA_SCHEMA
from sightlake.sources.ledger import CHECKPOINT_KEY
from sightlake.streaming.aggregates import read_window_counts
from tests.support import media
from tests.support.compare import values
from tests.support.rows import detection, write_csv, write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    database_args = f"--database cli_{uuid.uuid4().hex} --warehouse"

    def run_command(command):
        return cli.main(
            command.replace("--warehouse", database_args)
            .replace("@", f"{tmp_path}/")
            .split()
        )

    return run_command


def test_batch_commands_end_to_end(spark, run, tmp_path):
    files = {
        "videos/walk.avi": media.encode_avi(media.make_walking_person_frames(6)),
        "old/ids.json": json.dumps({CHECKPOINT_KEY: ["known"]}).encode(),
    }
    media.write_files(tmp_path, files)
    write_parquet(tmp_path / "model.parquet", media.CLASSES, media.CLASS_SCHEMA)
    write_csv(
        tmp_path / "in" / "a.csv",
        [detection("known"), detection("new", class_name="mug")],
    )

    assert (
        run("classify --videos @videos --model @model.parquet --staging @staging") == 0
    )
    assert run("validate --staging @staging") == 0
    assert run("validate --staging @in") == 0
    assert run("validate --staging @old") == 1
    assert run("import-checkpoints --warehouse @w --source @old") == 0
    assert run("import-checkpoints --warehouse @w --source @absent") == 0
    assert (
        run("load --warehouse @w --input @in --skip-refused --batch-folder @batches")
        == 0
    )
    assert (
        run("list-batches --warehouse @w --batch-folder @batches --save @inventory")
        == 0
    )
    assert run("list-stage --warehouse @w --save @staged") == 0
    assert run("update --warehouse @w --input @staging --no-batches") == 0
    assert run("compact-ledger --warehouse @w") == 0
    assert run("repair-ledger --warehouse @w --save @repairs") == 0
    assert values(spark.read.parquet(f"{tmp_path}/repairs"), "detection_id") == [
        "known"
    ]
    assert run("history --warehouse @w") == 0
    assert run("analyze objects_by_class --warehouse @w --save @result") == 0
    assert sorted(spark.read.parquet(f"{tmp_path}/result").collect()) == [
        ("mug", 1),
        ("person", 2),
    ]
    for listing in ("inventory", "staged"):
        assert values(spark.read.parquet(f"{tmp_path}/{listing}"), "records") == [1]


def test_streaming_commands_end_to_end(spark, run, tmp_path, configured):
    configured({"spark.sql.shuffle.partitions": "2"})
    frames = [
        media.make_camera_frame(n, n, image)
        for n, image in enumerate(media.make_walking_person_frames(6))
    ]
    write_parquet(tmp_path / "feed" / "0.parquet", frames, CAMERA_SCHEMA)
    write_parquet(tmp_path / "model.parquet", media.CLASSES, media.CLASS_SCHEMA)
    write_csv(tmp_path / "in" / "a.csv", [detection("delivered")])

    assert (
        run(
            "camera-load --source @feed --model @model.parquet --warehouse @w --progress @p1"
        )
        == 0
    )
    assert run("stream-load --source @in --warehouse @w --progress @p2") == 0
    assert run("stream-merge --max-bytes 1 --warehouse @w --progress @p3") == 0
    assert run("stream-windows --warehouse @w --progress @p4 --output @windows") == 0
    assert run("analyze objects_by_window --warehouse @w --save @result") == 0
    expected = [("camera_0", 0, 10, 2), ("yard.avi", 10, 20, 1)]
    assert sorted(spark.read.parquet(f"{tmp_path}/result").collect()) == expected
    assert (
        sorted(read_window_counts(spark, f"{tmp_path}/windows").collect()) == expected
    )


def test_query_command_prints_result(run, small_dir, capsys):
    assert run(f"query sales_filter_counts --data {small_dir}") == 0
    assert "rows_removed" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("validate --staging @absent.csv", "no_file"),
        ("ingest --warehouse @w --model @absent.onnx", "no model"),
        (
            "camera-detect --source @in --staging @s --progress @p --model @absent",
            "no model",
        ),
        ("sales --source @absent.csv --output @out", "no input"),
    ],
)
def test_missing_input_fails_and_logs_reason(run, tmp_path, caplog, line, reason):
    assert run(line) == 1
    assert reason in caplog.text and not list(tmp_path.iterdir())
