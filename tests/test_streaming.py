"""Tests for streaming queries that receive input in batches and restart before each batch."""

import pytest
from pyspark.errors import StreamingQueryException

from sightlake.operators.presence import BLOCK_BITS
from sightlake.operators.sales import SALES_TYPES
from sightlake.plans.load import load_staging
from sightlake.schema import CAMERA_SCHEMA, RECORD_COLUMNS, STORED_SCHEMA, to_ddl
from sightlake.sources.ledger import Ledger
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.staging import read_typed_staging, write_staging
from sightlake.sources.tables import stream_parquet
from sightlake.streaming import aggregates, camera, loading
from sightlake.streaming.control import Schedule
from sightlake.streaming.keyed_output import KeyedOutput
from tests.support import media
from tests.support.compare import assert_rows, values
from tests.support.rows import detection, make_df, write_csv, write_parquet


@pytest.fixture
def schedule(tmp_path, configured):
    configured({"spark.sql.shuffle.partitions": "2"})
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes batches to a Parquet source and runs a streaming query after each one."""

    def run(batches, schema, start_query):
        for batch in batches:
            file_index = len(list(tmp_path.glob("feed/*")))
            write_parquet(tmp_path / "feed" / f"{file_index}.parquet", batch, schema)
            start_query(
                stream_parquet(spark, str(tmp_path / "feed"), schema)
            ).awaitTermination()

    return run


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


WALKING_FRAMES = media.make_walking_person_frames(4)
CAMERA_BATCHES = [
    [
        media.make_camera_frame(2, 0, WALKING_FRAMES[1]),
        media.make_camera_frame(1, 0, WALKING_FRAMES[0]),
        media.make_camera_frame(3, 1, WALKING_FRAMES[1]),
        media.make_camera_frame(
            4, 5, WALKING_FRAMES[1], camera_index=7, pixels=b"short"
        ),
    ],
    [
        media.make_camera_frame(5, 0, WALKING_FRAMES[2]),
        media.make_camera_frame(6, 300, WALKING_FRAMES[3], fps=None),
    ],
]


def test_cameras_and_files_share_one_staging_folder(
    spark, warehouse, deliver, settings, output, schedule
):
    write_staging(make_df(spark, [detection("from a file")]), output)
    deliver(
        CAMERA_BATCHES,
        CAMERA_SCHEMA,
        lambda df: camera.start_staging(df, settings, output, schedule),
    )
    staged_df = read_typed_staging(spark, output, camera.CAMERA_RECORD_TYPES).filter(
        "frame_id IS NOT NULL"
    )
    assert values(staged_df, "frame_id", "timestamp_sec") == [
        (1, 0),
        (2, 0),
        (5, 0),
        (6, 10),
    ]
    load_staging(output, warehouse.stage, warehouse.ledger)
    assert values(warehouse.stage.read(), "frame_number", "x_min") == [
        (0, 0),
        (300, 3),
        (310, 20),
    ]


def test_annotated_frames_are_recovered_after_failure(
    spark, deliver, settings, output, schedule, monkeypatch
):
    def start_query(frames_df):
        return camera.start_staging(
            frames_df, settings, f"{output}/staging", schedule, f"{output}/frames"
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(camera, "write_micro_batch", lambda *_: 1 / 0)
        deliver(CAMERA_BATCHES[:1], CAMERA_SCHEMA, start_query)
    deliver(CAMERA_BATCHES[1:], CAMERA_SCHEMA, start_query)
    staged_df = read_typed_staging(
        spark, f"{output}/staging", camera.CAMERA_RECORD_TYPES
    )
    assert values(camera.read_annotated(spark, f"{output}/frames"), "frame_id") == [
        1,
        2,
        5,
        6,
    ]
    assert values(staged_df, "frame_id") == [1, 2, 5, 6]


def test_camera_load_deduplicates_by_arrival_order(
    warehouse, deliver, settings, schedule
):
    def start_query(frames_df):
        return camera.start_load(
            frames_df, settings, warehouse.stage, warehouse.ledger, schedule
        )

    deliver(CAMERA_BATCHES, CAMERA_SCHEMA, start_query)
    assert values(warehouse.stage.read(), "frame_number", "x_min") == [(0, 0), (300, 3)]


def test_camera_totals(spark, deliver, settings, output, schedule):
    totals = Snapshots(spark, output)
    deliver(
        CAMERA_BATCHES,
        CAMERA_SCHEMA,
        lambda df: camera.start_summary(df, settings, totals, schedule),
    )
    assert sorted(totals.read().collect()) == [
        ("camera_0", 5, 0, 4, 4),
        ("camera_7", 0, 1, 0, 0),
    ]


DELIVERIES = {
    "run_no=2/a.csv": [
        detection("lost at first", height=0),
        detection("noted"),
        detection("early"),
    ],
    "run_no=2/b.csv": [detection("lost at first")],
    "run_no=10/a.csv": [
        detection("lost at first", dom_r=1),
        detection("early", dom_r=1),
    ],
    "station.csv": [detection("early", dom_r=2), detection("lone")],
}
EXPECTED_LOADED_ROWS = [
    detection("early", run_no=2),
    detection("lost at first", dom_r=1, run_no=10),
    detection("lone", run_no=None),
]


@pytest.fixture
def load_deliveries(spark, warehouse, tmp_path, schedule):
    warehouse.ledger.note(make_df(spark, [detection("noted")]))

    def run(*file_names):
        for file_name in file_names:
            write_csv(tmp_path / "in" / file_name, DELIVERIES[file_name])
        deliveries_df = loading.read_deliveries(spark, str(tmp_path / "in"))
        loading.start_load(
            deliveries_df, warehouse.stage, warehouse.ledger, schedule
        ).awaitTermination()

    return run


def test_deliveries_are_loaded_incrementally(warehouse, load_deliveries):
    load_deliveries(*list(DELIVERIES)[:2])
    load_deliveries(*list(DELIVERIES)[2:])
    assert_rows(loading.read_stage_with_run_no(warehouse.stage), EXPECTED_LOADED_ROWS)


def test_bulk_load_recovers_from_ledger_write_failure(
    warehouse, load_deliveries, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Ledger, "note", lambda *_: 1 / 0)
        load_deliveries(*DELIVERIES)
    load_deliveries()
    assert_rows(loading.read_stage_with_run_no(warehouse.stage), EXPECTED_LOADED_ROWS)
    assert_rows(warehouse.ledger.read(), [*EXPECTED_LOADED_ROWS, detection("noted")])


def test_batch_of_already_loaded_ids_is_not_committed(spark, warehouse):
    for _ in range(2):
        loading.load_new_records(
            make_df(spark, [detection("a")]), warehouse.stage, warehouse.ledger
        )
    assert warehouse.stage.last_load() == 1


def test_stream_fails_on_delivery_with_missing_columns(
    warehouse, load_deliveries, tmp_path
):
    write_csv(tmp_path / "in" / "narrow.csv", [detection("a")], RECORD_COLUMNS[:-1])
    with pytest.raises(StreamingQueryException):
        load_deliveries()
    assert warehouse.stage.read().isEmpty()


def test_streaming_merge_updates_final_table_after_each_batch(
    spark, warehouse, schedule
):
    warehouse.final.append(
        make_df(spark, [detection("tied", dom_r=9), detection("newest")])
    )
    batches = [
        [detection("tied", dom_r=5)],
        [
            detection("tied", dom_r=1),
            detection("newest", ingestion_date="2020"),
            detection("late"),
        ],
    ]
    expected = [detection("tied", dom_r=5), detection("newest"), detection("late")]
    processing_time_schedule = Schedule(schedule.checkpoint, "0 seconds")
    query = loading.start_merge(
        warehouse.stage.stream(), warehouse, processing_time_schedule
    )
    try:
        for batch, expected_after_batch in zip(batches, (expected[:2], expected)):
            warehouse.stage.append(make_df(spark, batch))
            query.processAllAvailable()
            assert_rows(spark.table(warehouse.final_table), expected_after_batch)
    finally:
        query.stop()


def test_window_counts_ignore_duplicates(spark, deliver, output, schedule):
    other_window_row = detection("a", batch_window_start=0, batch_window_end=10)
    batches = [
        [
            detection("a"),
            detection("a"),
            other_window_row,
            detection("photo", source_type="image"),
        ],
        [detection("a", confidence=0.5), detection("b")],
    ]
    deliver(
        batches,
        STORED_SCHEMA,
        lambda df: aggregates.start_window_counts(df, output, schedule),
    )
    counts_df = aggregates.read_window_counts(spark, output)
    assert values(counts_df, "batch_window_start", "total_objects") == [(0, 1), (10, 2)]


def test_late_row_merges_two_presence_intervals(spark, deliver, output, schedule):
    def process_frames(*frame_numbers):
        batch = [detection("", frame_number=number) for number in frame_numbers]
        deliver(
            [batch],
            STORED_SCHEMA,
            lambda df: aggregates.start_presence(df, output, schedule),
        )
        return values(
            aggregates.read_presence(spark, output),
            "first_frame",
            "last_frame",
            "frames",
        )

    boundary = 2**BLOCK_BITS
    isolated_frames = [0, 60, boundary - 40, boundary + 20]
    assert process_frames(*isolated_frames) == [
        (number, number, 1) for number in isolated_frames
    ]
    assert process_frames(30, 60, 91, boundary - 10) == [
        (0, 60, 3),
        (91, 91, 1),
        (boundary - 40, boundary + 20, 3),
    ]


def test_sales_totals_are_rounded_once(spark, deliver, output, schedule):
    row = {
        "sales": 0.004,
        "status": "Shipped",
        "country": "NA",
        "year_id": 2024,
        "ordernumber": 1,
    }
    report = Snapshots(spark, output)
    deliver(
        [[row], [row]],
        to_ddl(SALES_TYPES),
        lambda df: aggregates.start_sales_totals(df, report, schedule),
    )
    assert report.read().collect() == [("NA", 2024, 0.01, 2)]


def test_keyed_output_handles_batch_replay_and_compaction(spark, output):
    sink = KeyedOutput(spark, output, "key string, value int", ["key"], whole_every=3)
    assert sink.read().isEmpty()
    batches = [(0, "ab"), (1, "b"), (1, "b"), (2, "cc"), (3, "a")]
    for batch_id, keys in batches:
        rows = [{"key": key, "value": batch_id} for key in keys]
        sink.write(make_df(spark, rows, sink.schema), batch_id)
    assert sorted(sink.read().collect()) == [("a", 3), ("b", 1), ("c", 2), ("c", 2)]
