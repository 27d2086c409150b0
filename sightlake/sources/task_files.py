"""Direct file I/O from Spark tasks, using PyArrow file systems.

Spark's readers skip empty files and names starting with a dot or an underscore, so media folders
are listed and read here instead.

Spark's writers generate their own file names, and writing one folder per name requires a final
commit in a single process. The two exports that need millions of named files therefore write them
directly. Each file is written by a single task and renamed into place only when complete, so writes
are safe under task failure, retries and speculative execution.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterable
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_MAX_NAME_LENGTH = 240
_READ_AHEAD_BYTES = 8 * 1024**2


class TaskFileSystem:
    """Task-side access to a folder, given by its absolute Hadoop path."""

    def __init__(self, folder: str):
        self._files, self._root = _resolve_filesystem(folder)
        self._last_folder = None

    def write(self, path: str, chunks: Iterable[bytes]) -> int:
        """Write the chunks to a relative path and return the file size in bytes."""
        target_path = f"{self._root}/{path}"
        if (folder := posixpath.dirname(target_path)) != self._last_folder:
            self._files.create_dir(folder)
            self._last_folder = folder
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        with self._files.open_output_stream(temp_path) as stream:
            size = sum(map(stream.write, chunks))
        self._files.move(temp_path, target_path)
        return size


def list_files(path: str) -> pa.Table:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for all files at or under an absolute path."""
    arrow_fs, root = _resolve_filesystem(path)
    entries = [arrow_fs.get_file_info(root)]
    if not entries[0].is_file:
        entries = arrow_fs.get_file_info(
            fs.FileSelector(root, allow_not_found=True, recursive=True)
        )
    entries = [entry for entry in entries if entry.is_file]
    return pa.table(
        {
            "file_path": pa.array(
                [path + entry.path[len(root) :] for entry in entries], pa.string()
            ),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
            ),
        }
    )


def open_file(path: str) -> BinaryIO:
    """Open a file of any size for buffered reading, given its absolute Hadoop path."""
    arrow_fs, location = _resolve_filesystem(path)
    return io.BufferedReader(arrow_fs.open_input_file(location), _READ_AHEAD_BYTES)


def read_file(path: str) -> bytes:
    """Read an entire file, given its absolute Hadoop path."""
    with open_file(path) as file:
        return file.read()


def shorten_file_name(name: str) -> str:
    """Return the name, replacing its middle with a hash if it is too long for file systems."""
    if len(name.encode()) <= _MAX_NAME_LENGTH:
        return name
    return f"{name[:26]}~{sha256(name.encode()).hexdigest()[:32]}~{name[-24:]}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", quote(path, safe="/:@")))
