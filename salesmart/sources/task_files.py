"""Read and write files from Spark tasks, on any shared file system that Arrow supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def can_open(path: str) -> bool:
    """Return whether Arrow supports the file system of a fully qualified path."""
    return bool(re.match(r"(file|hdfs|s3[an]?|gs|abfss?):", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``."""
    file_system, resolved_path = _resolve(path)
    return file_system.open_input_file(resolved_path)


def read_range(path: str, offset: int, length: int) -> bytes:
    """Read ``length`` bytes from a file, starting at ``offset``."""
    with open_file(path) as file:
        return file.read_at(length, offset)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``path``."""
    file_system, resolved_path = _resolve(path)
    folder = posixpath.dirname(resolved_path)
    temp_path = posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, resolved_path)


def make_attempt_file_name() -> str:
    """Return a file name that sorts by partition and is unique to this task attempt.

    Tasks return these names in their result. Spark commits only one attempt's result, so other attempts' files are never read.
    """
    return f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"(?!file:)[a-z][a-z0-9]*://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
