"""Read and write individual files from Python tasks on any file system PyArrow supports."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_file(file_system: fs.FileSystem, path: str) -> bytes:
    """Read a file's raw bytes without decompressing them."""
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


@contextmanager
def new_file(
    file_system: fs.FileSystem,
    path: str,
    drafts: str | None = None,
    second: int | None = None,
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a staging file that is moved to ``path`` if the block succeeds.

    The file is staged in ``drafts`` (by default a sibling ``_drafts`` directory) and remains there
    if the task is lost. ``second`` sets the modification time, in epoch seconds, on mounted file
    systems; object stores assign their own.
    """
    parent_dir = path.rpartition("/")[0]
    drafts = drafts or f"{parent_dir}/_drafts"
    staging_path = f"{drafts}/{uuid.uuid4().hex}"
    file_system.create_dir(drafts)
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    if second is not None and isinstance(file_system, fs.LocalFileSystem):
        os.utime(staging_path, (second, second))
    file_system.move(staging_path, path)
