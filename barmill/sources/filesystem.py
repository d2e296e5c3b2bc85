"""File system helpers that accept Spark paths and URIs, for use on the driver or executors."""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*)|(?=/))(?P<path>.*)", re.S
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORE_SCHEMES = ("s3", "gcs")

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_uri(spark: SparkSession, location: str | os.PathLike) -> str:
    """Qualify a path with Spark's default file system so it resolves the same way on every node."""
    location = os.fspath(location)
    if not _URI_PATTERN.fullmatch(location):
        default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        if default_fs.startswith("file:"):
            location = f"file:{os.path.abspath(location)}"
        elif location.startswith("/"):
            location = default_fs.rstrip("/") + location
        else:
            raise ValueError(f"Give an absolute path or a URI instead of {location!r}.")
    return location.rstrip("/")


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to an Arrow file system and path. Connections are cached."""
    uri = _URI_PATTERN.fullmatch(location)
    if not uri or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else os.path.abspath(location)
    root = f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['host'] or ''}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, base_path.rstrip("/") + uri["path"]


def safe_join(root: str, key: str) -> str:
    """Join a key to a root path, rejecting keys that could allow path traversal."""
    if any(segment in ("", ".", "..") for segment in key.split("/")):
        raise ValueError(f"{key!r} is not a relative path inside its folder.")
    return f"{root}/{key}"


def get_file_info(location: str) -> fs.FileInfo:
    """Return file system metadata for a location."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path)


def exists(location: str) -> bool:
    """Return whether a file or folder exists."""
    return get_file_info(location).type != fs.FileType.NotFound


def get_file_version(file_info: fs.FileInfo) -> dict[str, int]:
    """Return a file's ``size_bytes`` and its ``last_modified`` time in epoch microseconds.

    The timestamp is truncated to milliseconds to match the value reported by Spark's readers.
    """
    return {
        "size_bytes": file_info.size,
        "last_modified": file_info.mtime_ns // 1_000_000 * 1000,
    }


def list_folder(
    location: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the relative path and metadata of each entry. A missing folder yields nothing."""
    filesystem, path = resolve_filesystem(location)
    selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    for entry in filesystem.get_file_info(selector):
        yield entry.path[len(path) :].lstrip("/"), entry


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temp file that is moved to ``location`` on success.

    Each writer uses a unique temp file, so task retries and speculative execution are safe.
    """
    filesystem, path = resolve_filesystem(location)
    folder = posixpath.dirname(path)
    if filesystem.type_name not in _OBJECT_STORE_SCHEMES:
        filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_json(location: str, document: Any) -> None:
    """Atomically write a small JSON document on one line, so Spark's JSON reader can parse it."""
    with atomic_output(location) as stream:
        stream.write(json.dumps(document, default=str).encode() + b"\n")


def read_json(location: str) -> Any:
    """Read a small JSON document."""
    with open_file(location) as source:
        return json.loads(source.read())
