"""Read media files from image and video folders, or from a table of file contents.

Both sources produce the same ``media`` schema: ``file_path``, ``source_type`` (null outside the two
folders), ``source_id`` (the path relative to the source type's folder), ``size_bytes``,
``modified_at`` and ``content``. Content is read lazily. If it is null, the decoding task opens the
file by path.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sightlake.functions.expressions import with_sql_columns, quote, aggregate_by
from sightlake.functions.naming import has_extension, percent_decode
from sightlake.runtime import new_scratch_path
from sightlake.sources import filesystem
from sightlake.sources.task_files import TaskFileSystem, list_files, read_file
from sightlake.vision.decoding import DECODED_SIGNATURE

SOURCE_TYPES = ("image", "video")
BYTES_PER_TASK = 128 * 1024**2

# Extensions processed by detection runs, and the subsets counted by the inventory.
DETECTED_EXTENSIONS = {
    "image": ("jpg", "jpeg", "png", "bmp", "webp"),
    "video": ("mp4", "avi", "mov", "mkv", "webm"),
}
COUNTED_EXTENSIONS = {
    "image": ("jpg", "jpeg", "png"),
    "video": ("mp4", "avi", "mov", "mkv"),
}
DEMO_EXTENSIONS = {
    "image": DETECTED_EXTENSIONS["image"],
    "video": COUNTED_EXTENSIONS["video"],
}

_COLUMNS = (
    "file_path",
    "source_type",
    "source_id",
    "size_bytes",
    "modified_at",
    "content",
)
_DECODED_HEADER_EXPR = (
    rf"format_string('{DECODED_SIGNATURE.decode()} %d %d\n', image.height, image.width)"
)
_DECODED_CONTENT_EXPR = (
    f"IF(image.height > 0, concat(binary({_DECODED_HEADER_EXPR}), image.data), X'')"
)


def media_from_folders(
    spark: SparkSession,
    image_folder: str | None,
    video_folder: str | None,
    decode_jpeg: bool = True,
) -> DataFrame:
    """Recursively list all files in both folders, regardless of name. Missing folders count as empty.

    With ``decode_jpeg``, JPEG images are decoded by Spark's image data source, so the user does not
    need to supply a decoder.
    """
    input_folders = {"image": image_folder, "video": video_folder}
    folders = {
        source_type: filesystem.qualify_path(spark, folder)
        for source_type, folder in input_folders.items()
        if folder
    }
    if not folders:
        raise ValueError("Give an image folder, a video folder or both")
    listing = pa.concat_tables(
        _list_folder(source_type, folder) for source_type, folder in folders.items()
    )
    num_tasks = int(listing["size_bytes"].to_numpy().sum()) // BYTES_PER_TASK
    media = with_sql_columns(
        spark.createDataFrame(listing), content="binary(NULL)"
    ).select(*_COLUMNS)
    media = media.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism), "file_path"
    )

    is_jpeg = f"{_is_processable({'image': ('jpg', 'jpeg')})} AND size_bytes > 0"
    if decode_jpeg and not media.filter(is_jpeg).isEmpty():
        decoded_df = _read_decoded_jpegs(
            media.filter(is_jpeg), folders["image"]
        ).filter(is_jpeg)
        media = media.filter(f"NOT ({is_jpeg})").union(decoded_df)
    return _with_folder_metadata(media, folders)


def media_from_table(
    files_df: DataFrame, image_folder: str = "images", video_folder: str = "videos"
) -> DataFrame:
    """Read both folders' media from a table of ``file_path``, ``content`` and optional ``modified_at``."""
    folders = {"image": image_folder, "video": video_folder}
    type_cases = (
        f"WHEN startswith(file_path, {quote(f'{folder}/')}) THEN '{source_type}'"
        for source_type, folder in folders.items()
    )
    offset_cases = (
        f"WHEN '{source_type}' THEN {len(folder) + 2}"
        for source_type, folder in folders.items()
    )
    media = with_sql_columns(
        with_sql_columns(files_df, source_type=f"CASE {' '.join(type_cases)} END"),
        source_id=f"substring(file_path, CASE source_type {' '.join(offset_cases)} END)",
        modified_at=(
            "modified_at" if "modified_at" in files_df.columns else "timestamp(NULL)"
        ),
        size_bytes="bigint(octet_length(content))",
        content="coalesce(content, X'')",
    )
    return _with_folder_metadata(media.select(*_COLUMNS), folders)


def get_media_folders(media: DataFrame) -> dict[str, str]:
    """Return the folder for each source type, with a trailing slash."""
    return media.schema["source_type"].metadata["folders"]


def filter_by_source_type(media: DataFrame, source_type: str) -> DataFrame:
    """Filter to one source type's folder, using a path predicate that is pushed down to table scans."""
    folder = get_media_folders(media).get(source_type, "")
    return media.filter(
        f"startswith(file_path, {quote(folder)}) AND source_type = {quote(source_type)}"
    )


def list_media(
    media: DataFrame, extensions: Mapping[str, Sequence[str]] = DETECTED_EXTENSIONS
) -> DataFrame:
    """Return the files a run processes: top-level files whose extension matches their source type.

    A leading dot in a file name is not treated as an extension separator.
    """
    return media.filter(_is_processable(extensions))


def with_skip_reason(media: DataFrame) -> DataFrame:
    """Add a ``skipped`` column with the reason a run skips a file, and clear skipped files' content."""
    reason_expr = f"""CASE
        WHEN source_type IS NULL OR contains(source_id, '/') THEN 'folder'
        WHEN NOT ({_is_processable(DETECTED_EXTENSIONS)}) THEN 'extension'
        WHEN size_bytes = 0 THEN 'empty'
    END"""
    return with_sql_columns(
        with_sql_columns(media, skipped=reason_expr),
        content="IF(skipped IS NULL, content, X'')",
    )


def media_listing(media: DataFrame) -> DataFrame:
    """Return the names and sizes of the files in ``list_media``, sorted by path."""
    # Sorting samples its input. Shuffle first so that sampling does not read the contents again.
    listing_df = list_media(media).drop("modified_at", "content")
    return listing_df.hint("rebalance", "file_path").orderBy("file_path")


def media_inventory(media: DataFrame) -> DataFrame:
    """Count files and bytes, including subfolders. Always returns one row per source type."""
    counted_df = media.filter(
        _has_source_type_extension("source_id", COUNTED_EXTENSIONS)
    )
    metrics_df = counted_df.selectExpr(
        "source_type", "1L AS files", "size_bytes AS total_bytes"
    )
    return sum_by_source_type(metrics_df)


def sum_by_source_type(metrics_df: DataFrame) -> DataFrame:
    """Sum all other columns by ``source_type``, filling in zeros for source types with no rows."""
    metric_columns = [name for name in metrics_df.columns if name != "source_type"]
    zeros_df = metrics_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array{SOURCE_TYPES}) AS source_type",
        *(f"0L AS {name}" for name in metric_columns),
    )
    sum_exprs = {name: f"sum({name})" for name in metric_columns}
    return aggregate_by(metrics_df.unionByName(zeros_df), ["source_type"], **sum_exprs)


def select_demo_files(media: DataFrame, source_type: str, count: int) -> list[str]:
    """Return the first ``count`` demo file paths for a source type, or raise if there are too few."""
    candidates_df = list_media(media, {source_type: DEMO_EXTENSIONS[source_type]})
    selected_rows = candidates_df.select("file_path").orderBy("file_path").take(count)
    if len(selected_rows) < count:
        raise ValueError(
            f"The demo needs {count} {source_type} files, but found {len(selected_rows)}"
        )
    return [row.file_path for row in selected_rows]


def _with_folder_metadata(media: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    return media.withMetadata(
        "source_type",
        {
            "folders": {
                source_type: f"{folder}/" for source_type, folder in folders.items()
            }
        },
    )


def _list_folder(source_type: str, folder: str) -> pa.Table:
    files = list_files(folder)
    source_ids = pc.utf8_slice_codeunits(files["file_path"], len(folder) + 1)
    return files.append_column(
        "source_type", pa.repeat(source_type, len(files))
    ).append_column("source_id", source_ids)


def _read_decoded_jpegs(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read and decode a folder's JPEG files with Spark's image data source.

    The data source skips hidden files (names starting with a dot or an underscore), so those are
    read from temporary copies whose names are prefixed with the modification time.
    """
    spark = listing_df.sparkSession

    def read_images(
        source_folder: str, source_id_expr: str, modified_at_expr: str
    ) -> DataFrame:
        images_df = spark.read.load(
            source_folder,
            "image",
            pathGlobFilter="*.[jJ][pP]*[gG]",
            recursiveFileLookup=True,
        )
        images_df = with_sql_columns(
            images_df,
            inside=f"substring({percent_decode('_metadata.file_path')}, {len(source_folder) + 2})",
        )
        path_expr = f"concat({quote(folder)}, '/', {source_id_expr})"
        return images_df.selectExpr(
            path_expr,
            "'image'",
            source_id_expr,
            "_metadata.file_size",
            modified_at_expr,
            _DECODED_CONTENT_EXPR,
        )

    decoded_df = read_images(folder, "inside", "_metadata.file_modification_time")
    hidden_df = listing_df.filter("source_id RLIKE '^[._]'")
    if not hidden_df.isEmpty():
        scratch_folder = filesystem.qualify_path(spark, new_scratch_path(spark, "jpeg"))

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task_fs = TaskFileSystem(scratch_folder)
            for batch in batches:
                for source_path, target_name in zip(*batch.to_pydict().values()):
                    task_fs.write(target_name, [read_file(source_path)])
                yield batch

        copies_df = hidden_df.selectExpr(
            "file_path", "printf('%016d%s', unix_millis(modified_at), source_id)"
        )
        copies_df.mapInArrow(copy_files, copies_df.schema).count()
        modified_at_expr = "timestamp_millis(bigint(left(inside, 16)))"
        decoded_df = decoded_df.union(
            read_images(scratch_folder, "substring(inside, 17)", modified_at_expr)
        )
    return decoded_df.toDF(*_COLUMNS)


def _is_processable(extensions: Mapping[str, Sequence[str]]) -> str:
    return f"NOT contains(source_id, '/') AND ({_has_source_type_extension('substring(source_id, 2)', extensions)})"


def _has_source_type_extension(
    name_expr: str, extensions: Mapping[str, Sequence[str]]
) -> str:
    return " OR ".join(
        f"(source_type = {quote(source_type)} AND {has_extension(name_expr, allowed_extensions)})"
        for source_type, allowed_extensions in extensions.items()
    )
