"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMITTED = "_COMMITTED"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, as required by the catalog."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def find_files(spark: SparkSession, path: str, name_pattern: str) -> list[str]:
    """Find files at or under ``path`` that match ``name_pattern``, skipping hidden directories."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        is_match = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            name_pattern
        ).accept(hadoop_path)
        return [qualify_path(spark, path)] if is_match else []
    matches, dir_pattern = [], ""
    while len(_glob_status(spark, path, f"{dir_pattern}*")):
        matches += glob(spark, path, dir_pattern + name_pattern)
        dir_pattern += "[!._]*/"
    return matches


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, resolve_path(spark, target)[1]
    ):
        raise OSError(f"Could not rename {path} to {target}")


def require_exists(spark: SparkSession, path: str, description: str = "input") -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {description} at {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file; it must not exist yet."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def check_replaceable(spark: SparkSession, path: str, *allowed_patterns: str) -> None:
    """Raise if ``path`` contains anything but Spark markers and names matching ``allowed_patterns``.

    Spark's overwrite mode deletes everything in the target directory, so this guards against data
    loss from a mistyped output path.
    """
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    pattern = "{" + ",".join(["_SUCCESS", "_temporary", *allowed_patterns]) + "}"
    allowed_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    if len(fs.listStatus(hadoop_path, allowed_filter)) < len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"Refusing to replace {path}: it is not this job's earlier output"
        )


@dataclass(frozen=True)
class FolderSeries:
    """Sequentially numbered directories under one root, visible to readers only once committed.

    New data is written to a new directory and committed when complete, so a failed job never
    exposes partial output. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    prefix: str

    def folder(self, sequence_no: int) -> str:
        """Return the directory path for a sequence number, zero-padded to sort in numeric order."""
        return f"{self.root}/{self.prefix}{sequence_no:08d}"

    def unused(self) -> int:
        """Return the sequence number after the highest existing one, committed or not."""
        statuses = _glob_status(self.spark, self.root, self.prefix + "[0-9]" * 8)
        if not statuses:
            return 1
        return (
            int(re.search(r"\d+$", statuses[len(statuses) - 1].getPath().getName())[0])
            + 1
        )

    def latest(self) -> int:
        """Return the highest committed sequence number, or 0 if there is none."""
        return next(
            (n for n in range(self.unused() - 1, 0, -1) if self.is_committed(n)), 0
        )

    def is_committed(self, sequence_no: int) -> bool:
        """Return whether the directory has a commit marker."""
        return exists(self.spark, f"{self.folder(sequence_no)}/{_COMMITTED}")

    def commit(self, sequence_no: int) -> None:
        """Mark the directory as complete by writing its commit marker."""
        write_bytes(self.spark, f"{self.folder(sequence_no)}/{_COMMITTED}")
