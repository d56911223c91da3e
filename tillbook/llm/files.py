"""Files that tasks write and read themselves, in any store that PyArrow can open."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import NativeFile, Table, fs, parquet


def open_file(location: str) -> NativeFile:
    """Open a file for reading. On a mounted file system it is memory-mapped."""
    store, path = _resolve_filesystem(location)
    return store.open_input_file(path)


def read_table(location: str) -> Table:
    """Read a small Parquet folder whole."""
    store, path = _resolve_filesystem(location)
    return parquet.read_table(
        path, filesystem=store, partitioning=None, use_threads=False
    )


@contextmanager
def create_file(location: str) -> Iterator[NativeFile]:
    """Write a file that gets its name only when it is whole, so a lost task leaves no torso."""
    store, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    store.create_dir(folder)
    with store.open_output_stream(draft, compression=None, buffer_size=1 << 20) as file:
        yield file
    store.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", location))
