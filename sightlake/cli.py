"""Command-line interface with one subcommand per job. Run ``python -m sightlake --help``."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from sightlake.operators import (
    analytics,
    neighbors,
    presence,
    quality,
    sketches,
    tracking,
)
from sightlake.operators.sales import SALES_TYPES
from sightlake.plans import classify, export, flows, load, merge, repair, report, sync
from sightlake.plans.sales import write_sales_reports
from sightlake.queries import (
    boxes,
    detections,
    pictures,
    sales,
    staging,
    streams,
    warehouse,
)
from sightlake.schema import CAMERA_SCHEMA, FRAME_STEP, MIN_CONFIDENCE, to_ddl
from sightlake.sources import filesystem
from sightlake.sources.annotations import AnnotationStore
from sightlake.sources.batches import batch_inventory
from sightlake.sources.ledger import Ledger, read_checkpoint_files
from sightlake.sources.media import media_from_folders, media_from_table
from sightlake.sources.models import load_detector
from sightlake.sources.snapshots import Snapshots
from sightlake.sources.staging import validate_staging
from sightlake.sources.tables import stream_parquet
from sightlake.sources.warehouse import TableNames, Warehouse
from sightlake.streaming import aggregates, camera, loading
from sightlake.streaming.control import Schedule
from sightlake.vision.decoding import Decoders

log = logging.getLogger("sightlake")

ANALYSES = {
    function.__name__: function
    for function in (
        analytics.preview,
        analytics.whole_row_preview,
        analytics.objects_by_class,
        analytics.persons_by_video,
        analytics.avg_area_by_class,
        analytics.colors_by_class,
        analytics.objects_by_window,
        analytics.regions_by_class,
        analytics.peak_persons_by_window,
        analytics.top_detections_by_class,
        analytics.source_catalog,
        analytics.class_cooccurrence,
        presence.presence_intervals,
        neighbors.related_object_flags,
        tracking.track_objects,
        tracking.distinct_persons,
        quality.derived_column_audit,
        sketches.class_quantiles,
    )
}
QUERIES = {
    name: function
    for module in (boxes, detections, pictures, sales, staging, streams, warehouse)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and name[0] != "_"
    and not name.endswith("_sql")
}

_BOOLEAN_FLAG = {"action": "store_true"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--database": {"default": TableNames.database},
    "--stage-table": {"default": TableNames.stage},
    "--final-table": {"default": TableNames.final},
    "--published-view": {"default": TableNames.published},
    "--images": {"help": "the image folder"},
    "--videos": {"help": "the video folder"},
    "--media-table": {
        "help": "a Parquet table of file_path and content that holds both folders"
    },
    "--decoders": {
        "type": resolve_name,
        "help": "your Decoders for other formats, as module:name",
    },
    "--encoders": {
        "type": resolve_name,
        "required": True,
        "help": "your Encoders, as module:name",
    },
    "--model": {
        "required": True,
        "help": "an .onnx network or a Parquet table of key colours",
    },
    "--min-confidence": {"type": float, "default": MIN_CONFIDENCE},
    "--frame-step": {
        "type": int,
        "default": FRAME_STEP,
        "help": "search every n-th video frame",
    },
    "--clock": {
        "help": "the records' stamp as 'yyyy-MM-dd HH:mm:ss'; by default the current time"
    },
    "--mode": {"choices": list(classify.SOURCE_TYPES_BY_MODE), "default": "all"},
    "--staging": {"required": True, "help": "the staging CSV"},
    "--annotated": {
        "help": "the folder for annotated frames; none are kept without it"
    },
    "--append": {**_BOOLEAN_FLAG, "help": "keep what is already staged"},
    "--input": {"help": "the staging CSV; by default the warehouse's"},
    "--skip-refused": {
        **_BOOLEAN_FLAG,
        "help": "leave out files that lack record columns instead of failing",
    },
    "--ledger": {"help": "the ledger's folder; by default the warehouse's"},
    "--batch-folder": {"help": "the folder of CSV batches; by default the warehouse's"},
    "--no-batches": {
        **_BOOLEAN_FLAG,
        "help": "skip the export of one CSV batch per source and window",
    },
    "--dry-run": {**_BOOLEAN_FLAG, "help": "write the batches and load nothing"},
    "--source": {"required": True, "help": "the file or folder to read"},
    "--output": {"required": True, "help": "the folder to write"},
    "--schema": {"help": "the CSV's columns and types in DDL; inferred without it"},
    "--image-count": {"type": int, "default": 2},
    "--video-count": {"type": int, "default": 2},
    "--progress": {"required": True, "help": "the stream's checkpoint folder"},
    "--every": {
        "help": "keep running at an interval such as '10 seconds'; else catch up and end"
    },
    "--max-bytes": {"type": int, "help": "take in about so much input per micro-batch"},
    "--max-gap": {"type": int, "default": presence.MAX_FRAME_GAP, "help": "in frames"},
    "--published": {
        **_BOOLEAN_FLAG,
        "help": "read the published view instead of the final table",
    },
    "--data": {"required": True, "help": "the folder of Parquet tables"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "analysis": {"choices": list(ANALYSES)},
    "query": {"choices": sorted(QUERIES)},
}
_WAREHOUSE_OPTIONS = (
    "--warehouse --database --stage-table --final-table --published-view"
)
_MEDIA_OPTIONS = "--images --videos --media-table --decoders"
_MODEL_OPTIONS = "--model --min-confidence --frame-step --clock"
_BATCH_OPTIONS = "--batch-folder --no-batches"
_STREAM_OPTIONS = "--progress --every"
_SPARK_CONF = {
    "spark.app.name": "sightlake",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. On invalid input, log a one-line error and return exit code 1."""
    parser = argparse.ArgumentParser(
        "sightlake", description="Object-detection data jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(SparkSession.builder.config(map=_SPARK_CONF).getOrCreate(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, " ".join(options).split()
        return command

    return register


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    table_names = TableNames(
        args.database, args.stage_table, args.final_table, args.published_view
    )
    return Warehouse.open(spark, args.warehouse, table_names)


def _read_media(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.media_table:
        files_df = spark.read.parquet(args.media_table)
        return media_from_table(
            files_df, args.images or "images", args.videos or "videos"
        )
    return media_from_folders(
        spark, args.images, args.videos, decode_jpeg=args.decoders is None
    )


def _build_detection_settings(
    spark: SparkSession, args: Namespace
) -> classify.DetectionSettings:
    return classify.DetectionSettings(
        load_detector(spark, args.model, args.min_confidence),
        args.min_confidence,
        args.frame_step,
        getattr(args, "decoders", None) or Decoders(),
        args.clock,
    )


def _read_source_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return stream_parquet(spark, args.source, schema, getattr(args, "max_bytes", None))


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.progress, args.every)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(100, truncate=False)


@_register_command("init", _WAREHOUSE_OPTIONS)
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the database and its tables if they do not exist, and list them."""
    _open_warehouse(spark, args)


@_register_command(
    "classify", _MEDIA_OPTIONS, _MODEL_OPTIONS, "--mode --staging --annotated --append"
)
def _classify(spark: SparkSession, args: Namespace) -> None:
    """Detect objects in images and videos and write the staging CSV."""
    settings = _build_detection_settings(spark, args)
    media_df = _read_media(spark, args)
    classify.classify_media(
        media_df, settings, args.staging, args.annotated, args.mode, args.append
    )


@_register_command("export", "--source --output --encoders")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a folder of annotated frames as image and video files using the supplied encoders."""
    export.export_media(
        AnnotationStore(spark, args.source).read(), args.output, args.encoders
    )


@_register_command("validate", "--staging")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate that the staging path exists and each file has a header, the key columns and data."""
    validate_staging(spark, args.staging)


@_register_command(
    "load",
    _WAREHOUSE_OPTIONS,
    "--input --skip-refused --ledger",
    _BATCH_OPTIONS,
    "--dry-run",
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Clean the staging CSV and append detections to the stage table, skipping any already loaded."""
    target = _open_warehouse(spark, args)
    ledger = Ledger(spark, args.ledger) if args.ledger else target.ledger
    batch_folder = None if args.no_batches else args.batch_folder or target.batch_folder
    input_path = args.input or target.staging_folder
    load.load_staging(
        input_path, target.stage, ledger, batch_folder, args.dry_run, args.skip_refused
    )


@_register_command("merge", _WAREHOUSE_OPTIONS)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the stage table into the final table."""
    merge.merge_stage(_open_warehouse(spark, args))


@_register_command("update", _WAREHOUSE_OPTIONS, "--input --no-batches")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Load the staging CSV, then merge the stage table into the final table."""
    target = _open_warehouse(spark, args)
    flows.load_and_merge(
        target, args.input, None if args.no_batches else target.batch_folder
    )


@_register_command(
    "ingest", _WAREHOUSE_OPTIONS, _MEDIA_OPTIONS, _MODEL_OPTIONS, "--no-batches"
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Detect objects in all media, then load and merge the detections."""
    settings = _build_detection_settings(spark, args)
    media_df = _read_media(spark, args)
    flows.media_to_warehouse(
        _open_warehouse(spark, args), media_df, settings, not args.no_batches
    )


@_register_command("sync", _WAREHOUSE_OPTIONS, _MEDIA_OPTIONS, _MODEL_OPTIONS, "--save")
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the final table with added, replaced and removed media files."""
    settings = _build_detection_settings(spark, args)
    media_df = _read_media(spark, args)
    _save_or_show(
        sync.sync_media(_open_warehouse(spark, args), media_df, settings), args
    )


@_register_command(
    "refresh", _WAREHOUSE_OPTIONS, _MEDIA_OPTIONS, _MODEL_OPTIONS, "--mode --no-batches"
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Discard all load state, rebuild it from the media and publish it."""
    settings = _build_detection_settings(spark, args)
    media_df = _read_media(spark, args)
    flows.run_full_refresh(
        _open_warehouse(spark, args),
        media_df,
        settings,
        [args.mode],
        not args.no_batches,
    )


@_register_command(
    "demo",
    _WAREHOUSE_OPTIONS,
    _MEDIA_OPTIONS,
    _MODEL_OPTIONS,
    "--image-count --video-count --save",
)
def _demo(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh using only the first few images and videos."""
    settings = _build_detection_settings(spark, args)
    media_df = _read_media(spark, args)
    target = _open_warehouse(spark, args)
    _save_or_show(
        flows.run_demo(target, media_df, settings, args.image_count, args.video_count),
        args,
    )


@_register_command("publish", _WAREHOUSE_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Expose the stage table through the published view."""
    _open_warehouse(spark, args).publish()


@_register_command("import-checkpoints", _WAREHOUSE_OPTIONS, "--source")
def _import_checkpoints(spark: SparkSession, args: Namespace) -> None:
    """Import IDs from JSON checkpoint files into the ledger."""
    if filesystem.exists(spark, args.source):
        _open_warehouse(spark, args).ledger.import_checkpoints(
            read_checkpoint_files(spark, args.source)
        )
    else:
        log.warning("There are no checkpoint files at %s", args.source)


@_register_command("compact-ledger", _WAREHOUSE_OPTIONS)
def _compact_ledger(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the ledger by ID and compact it into a few sorted files."""
    _open_warehouse(spark, args).ledger.compact()


@_register_command("repair-ledger", _WAREHOUSE_OPTIONS, "--save")
def _repair_ledger(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the ledger from the stored detections and list the added and removed IDs."""
    _save_or_show(
        repair.repair_ledger(_open_warehouse(spark, args)).filter("action <> 'kept'"),
        args,
    )


@_register_command("history", _WAREHOUSE_OPTIONS, "--save")
def _history(spark: SparkSession, args: Namespace) -> None:
    """List the saved reports with the model and settings of each run."""
    _save_or_show(
        report.read_run_history(spark, _open_warehouse(spark, args).report_folder), args
    )


@_register_command("report", _WAREHOUSE_OPTIONS, _MEDIA_OPTIONS, "--input --save")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Save and show the metrics for the latest run."""
    _save_or_show(
        report.report_run(
            _open_warehouse(spark, args), _read_media(spark, args), args.input
        ),
        args,
    )


@_register_command("list-batches", _WAREHOUSE_OPTIONS, "--batch-folder --save")
def _list_batches(spark: SparkSession, args: Namespace) -> None:
    """List the CSV batches from the latest load with their record counts and sizes in bytes."""
    batch_folder = args.batch_folder or _open_warehouse(spark, args).batch_folder
    _save_or_show(batch_inventory(spark, batch_folder), args)


@_register_command("list-stage", _WAREHOUSE_OPTIONS, "--save")
def _list_stage(spark: SparkSession, args: Namespace) -> None:
    """List the stage table's files with their sizes in bytes and record counts."""
    _save_or_show(_open_warehouse(spark, args).stage.files(), args)


@_register_command("analyze", "analysis", _WAREHOUSE_OPTIONS, "--published --save")
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a report over a warehouse's detections."""
    target = _open_warehouse(spark, args)
    detections_df = (
        target.publish() if args.published else spark.table(target.final_table)
    )
    _save_or_show(ANALYSES[args.analysis](detections_df), args)


@_register_command("query", "query --data --save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables."""
    _save_or_show(QUERIES[args.query](spark, args.data), args)


@_register_command("sales", "--source --output --schema")
def _sales(spark: SparkSession, args: Namespace) -> None:
    """Write the three sales reports from a sales CSV."""
    write_sales_reports(spark, args.source, args.output, args.schema)


@_register_command(
    "camera-detect",
    "--source --staging --annotated --max-bytes",
    _MODEL_OPTIONS,
    _STREAM_OPTIONS,
)
def _camera_detect(spark: SparkSession, args: Namespace) -> None:
    """Detect objects in a Parquet stream of camera frames and append the records to staging."""
    settings = _build_detection_settings(spark, args)
    frames_df = _read_source_stream(spark, args, CAMERA_SCHEMA)
    camera.start_staging(
        frames_df, settings, args.staging, _build_schedule(args), args.annotated
    ).awaitTermination()


@_register_command(
    "camera-load", "--source", _WAREHOUSE_OPTIONS, _MODEL_OPTIONS, _STREAM_OPTIONS
)
def _camera_load(spark: SparkSession, args: Namespace) -> None:
    """Detect objects in a stream of camera frames and load each detection once."""
    settings = _build_detection_settings(spark, args)
    frames_df = _read_source_stream(spark, args, CAMERA_SCHEMA)
    target = _open_warehouse(spark, args)
    query = camera.start_load(
        frames_df, settings, target.stage, target.ledger, _build_schedule(args)
    )
    query.awaitTermination()


@_register_command(
    "camera-summary", "--source --output --max-bytes", _MODEL_OPTIONS, _STREAM_OPTIONS
)
def _camera_summary(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts of frames, failed reads and detections per camera."""
    settings = _build_detection_settings(spark, args)
    frames_df = _read_source_stream(spark, args, CAMERA_SCHEMA)
    output_store = Snapshots(spark, args.output)
    camera.start_summary(
        frames_df, settings, output_store, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "stream-load", "--source --skip-refused", _WAREHOUSE_OPTIONS, _STREAM_OPTIONS
)
def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Clean and load staging CSV files as they arrive."""
    source_df = loading.read_deliveries(spark, args.source)
    target = _open_warehouse(spark, args)
    query = loading.start_load(
        source_df, target.stage, target.ledger, _build_schedule(args), args.skip_refused
    )
    query.awaitTermination()


@_register_command("stream-merge", _WAREHOUSE_OPTIONS, _STREAM_OPTIONS, "--max-bytes")
def _stream_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert staged rows into the final table as they arrive."""
    target = _open_warehouse(spark, args)
    loading.start_merge(
        target.stage.stream(args.max_bytes), target, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "stream-windows", _WAREHOUSE_OPTIONS, _STREAM_OPTIONS, "--output --max-bytes"
)
def _stream_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts of staged detections per video and window."""
    staged_df = _open_warehouse(spark, args).stage.stream(args.max_bytes)
    aggregates.start_window_counts(
        staged_df, args.output, _build_schedule(args)
    ).awaitTermination()


@_register_command(
    "stream-presence",
    _WAREHOUSE_OPTIONS,
    _STREAM_OPTIONS,
    "--output --max-gap --max-bytes",
)
def _stream_presence(spark: SparkSession, args: Namespace) -> None:
    """Track the intervals during which a person is visible in each source."""
    staged_df = _open_warehouse(spark, args).stage.stream(args.max_bytes)
    aggregates.start_presence(
        staged_df, args.output, _build_schedule(args), args.max_gap
    ).awaitTermination()


@_register_command("stream-sales", "--source --output --max-bytes", _STREAM_OPTIONS)
def _stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Update the sales report by country and year as Parquet extracts arrive."""
    sales_df = _read_source_stream(spark, args, to_ddl(SALES_TYPES))
    output_store = Snapshots(spark, args.output)
    aggregates.start_sales_totals(
        sales_df, output_store, _build_schedule(args)
    ).awaitTermination()
