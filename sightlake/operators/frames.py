"""Decode media files into DataFrames of frames and process their pixels.

A frame's ``pixels`` are stored in row-major order from the top, three bytes per pixel (BGR),
without padding. Pixel operations are written as steps over a partition's rows. Steps are chained in
one Python worker, so decoding, inference and drawing need no round trip to the JVM between them.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sightlake.schema import FALLBACK_FPS, FRAME_STEP, SOURCE_COLUMNS, to_ddl
from sightlake.sources.media import with_skip_reason
from sightlake.sources.task_files import open_file
from sightlake.vision.decoding import Decoders, DecodeError, Video

Step = Callable[[Iterable[dict]], Iterator[dict]]

FILE_COLUMNS = (*SOURCE_COLUMNS, "file_path", "size_bytes", "skipped", "content")

# ``frames_read`` counts the row's own frame plus the following frames skipped by sampling.
# ``fault`` is set on the last row of a file that was not fully read.
FRAME_TYPES = {
    "source_type": "string",
    "source_id": "string",
    "frame_number": "int",
    "fps": "double",
    "frame_width": "int",
    "frame_height": "int",
    "frames_read": "bigint",
    "fault": "struct<file_path: string, reason: string, size_bytes: long, frames_read: long, detail: string>",
    "pixels": "binary",
}

IS_READABLE = """coalesce(
    frame_width > 0 AND frame_height > 0 AND octet_length(pixels) = 3D * frame_width * frame_height,
    false
)"""

_BATCH_ROWS = 2_048
_BATCH_BYTES = 16 * 1024**2


def decode_media(
    media_df: DataFrame, frame_step: int = FRAME_STEP, decoders: Decoders = Decoders()
) -> DataFrame:
    """Return one row per readable image or sampled video frame, preserving original frame numbers."""
    files_df = with_skip_reason(media_df).select(*FILE_COLUMNS)
    frames_df = map_frames(
        files_df, [make_decode_step(frame_step, decoders)], to_ddl(FRAME_TYPES)
    )
    return frames_df.where("frames_read > 0").drop("frames_read", "fault")


def make_decode_step(frame_step: int, decoders: Decoders) -> Step:
    """Create a step that decodes files into frames. A file with no frames yields one row with no image."""
    if frame_step < 1:
        raise ValueError("The frame step must be at least 1")

    def decode(files: Iterable[dict]) -> Iterator[dict]:
        for source in files:
            content = source.pop("content")
            if source["skipped"]:
                yield {
                    **source,
                    "frames_read": 0,
                    "fault": _build_error_record(source, source["skipped"]),
                }
                continue
            with (
                open_file(source["file_path"])
                if content is None
                else io.BytesIO(content)
            ) as file:
                try:
                    yield from _sample_frames(
                        source, _open_media(source, file, decoders), frame_step
                    )
                except DecodeError as error:
                    yield {
                        **source,
                        "frames_read": 0,
                        "fault": _build_error_record(source, "unreadable", str(error)),
                    }

    return decode


def _open_media(source: dict, file: BinaryIO, decoders: Decoders) -> Video:
    if source["source_type"] == "image":
        return Video(0.0, [decoders.image(file.read())])
    video = decoders.video(file)
    return video._replace(fps=float(video.fps or FALLBACK_FPS))


def _sample_frames(source: dict, video: Video, frame_step: int) -> Iterator[dict]:
    row, frame_count = {**source, "frames_read": 0}, 0
    for image in video.pictures:
        if frame_count % frame_step == 0:
            if frame_count:
                yield row
            height, width = image.shape[:2]
            row = dict(source, frame_number=frame_count, fps=video.fps, frames_read=0)
            # Copy the image: the decoder may reuse its buffer for later frames before this row is yielded.
            row.update(frame_width=width, frame_height=height, picture=image.copy())
        row["frames_read"] += 1
        frame_count += 1
    if frame_count < max(video.announced, 1):
        detail = f"{frame_count} of {video.announced} announced frames are complete"
        row["fault"] = _build_error_record(
            source, "cut_off" if frame_count else "unreadable", detail, frame_count
        )
    yield row


def _build_error_record(
    source: dict, reason: str, detail: str | None = None, frames_read: int = 0
) -> tuple:
    return source["file_path"], reason, source["size_bytes"], frames_read, detail


def map_frames(df: DataFrame, steps: Iterable[Step], schema: str) -> DataFrame:
    """Apply ``steps`` to each partition. Every step consumes and yields rows as dictionaries.

    Steps receive non-null ``pixels`` as the array ``picture``, which is converted back if the schema
    includes ``pixels``. Steps represent an array of structs as a NumPy record array. Output is
    emitted in batches of bounded size, regardless of video length.
    """
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (_with_image(row) for batch in batches for row in batch.to_pylist())
        for step in steps:
            rows = step(rows)
        return _iter_record_batches(rows, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _with_image(row: dict) -> dict:
    pixels = row.pop("pixels", None)
    if pixels is not None:
        shape = row["frame_height"], row["frame_width"], 3
        row["picture"] = np.frombuffer(pixels, np.uint8).reshape(shape)
    return row


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    include_pixels = "pixels" in schema.names
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        image = row.pop("picture", None)
        if include_pixels and image is not None:
            row["pixels"] = image.tobytes()
            buffered_bytes += image.size
        buffered_rows.append(row)
        if len(buffered_rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield _to_record_batch(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield _to_record_batch(buffered_rows, schema)


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        _to_arrow_array([row.get(field.name) for row in rows], field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _to_arrow_array(values: list, dtype: pa.DataType) -> pa.Array:
    if not (arrays := [value for value in values if isinstance(value, np.ndarray)]):
        return pa.array(values, dtype)
    records = np.concatenate(arrays)
    fields = list(dtype.value_type)
    child_arrays = [
        pa.array(records[field.name], field.type, from_pandas=True) for field in fields
    ]
    offsets = np.cumsum([0, *(0 if value is None else len(value) for value in values)])
    is_null = pa.array([value is None for value in values])
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(child_arrays, fields=fields), mask=is_null
    )
