"""Single-file I/O on local disks, HDFS and object stores, usable from the driver and executors.

Spark's writers choose their own file names. Manifests, table heads and ``<ticker>.csv`` files
need exact names, so they go through Arrow's file systems instead.
"""

from __future__ import annotations

import functools
import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from barmill.errors import OutputConflictError

_URI = re.compile(r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path``, which may lack a scheme, to the fully qualified URI that Spark uses."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    hadoop_fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return hadoop_fs.makeQualified(hadoop_path).toString()


def unsupported_chars_pattern(spark: SparkSession) -> str:
    """Return a regex matching the characters that Spark's JVM does not support in file names.

    Outside a UTF-8 locale this includes all non-ASCII characters, and files whose names contain
    them do not even appear in listings.
    """
    encoding = spark._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    return r"\x00" if encoding == "UTF-8" else r"[^\x01-\x7f]"


def get_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a qualified URI and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).group("scheme", "authority", "path")
    file_system, root = _open_root(_ARROW_SCHEMES.get(scheme, scheme), authority or "")
    return file_system, root.rstrip("/") + path


@functools.cache
def _open_root(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def exists(uri: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = get_filesystem(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = get_filesystem(uri)
    file_system.create_dir(path)


def list_files(uri: str) -> list[fs.FileInfo]:
    """List the files directly inside a folder."""
    file_system, path = get_filesystem(uri)
    return [
        info
        for info in file_system.get_file_info(fs.FileSelector(path))
        if info.is_file
    ]


def list_folders(uri: str) -> list[str]:
    """Return the sorted subfolder names, or an empty list if the folder does not exist."""
    file_system, path = get_filesystem(uri)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(info.base_name for info in entries if not info.is_file)


def check_safe_to_overwrite(
    spark: SparkSession, folder: str, parts: str = "part-"
) -> None:
    """Raise if ``folder`` contains anything other than table data and Spark's marker files.

    Table data is any entry prefixed with ``parts`` or ``part-``. A missing folder is safe.
    Spark's overwrite clears the whole folder, so a mistyped path would otherwise destroy data.
    """
    file_system, path = get_filesystem(qualify_path(spark, folder))
    for entry in file_system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if not entry.base_name.startswith((parts, "part-", "_", ".")):
            raise OutputConflictError(
                f"will not overwrite {folder}: it holds {entry.base_name}"
            )


def read_bytes(uri: str) -> bytes:
    """Read the entire contents of a file."""
    return read_file(*get_filesystem(uri))


def write_bytes(uri: str, data: bytes) -> None:
    """Atomically create or overwrite a file."""
    write_file_atomically(*get_filesystem(uri), data)


def read_file(file_system: fs.FileSystem, path: str) -> bytes:
    """Read the entire contents of a file from an already open file system."""
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_file_atomically(file_system: fs.FileSystem, path: str, data: bytes) -> None:
    """Write to a temporary file and rename it, so readers and retries never see a partial file."""
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    file_system.move(temp_path, path)
