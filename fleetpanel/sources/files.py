"""File listing and small-file I/O on any Hadoop-compatible file system."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from string import printable
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for ``path``, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _resolve_hadoop_path(spark, fs.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )


def to_arrow_uri(uri: str) -> str:
    """Convert the scheme of a URI from `qualify_path` to its Arrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified URI, for tasks that stream or seek.

    Arrow reads credentials from the environment, not from the Hadoop configuration.
    """
    return pyarrow.fs.FileSystem.from_uri(quote(to_arrow_uri(uri), safe=printable))


def arrow_finds(uri: str) -> bool:
    """Return whether a qualified URI exists and Arrow can access it. Not all file systems are supported."""
    try:
        fs, path = resolve_arrow_path(uri)
        return fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound
    except (OSError, pyarrow.ArrowException):
        return False


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return file sizes by URI for a glob, recursing into folders and skipping their hidden entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    size_by_uri = {}
    stack = list(fs.globStatus(hadoop_path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            stack += [
                s for s in children if not s.getPath().getName().startswith(("_", "."))
            ]
        else:
            size_by_uri[status.getPath().toUri().toASCIIString()] = status.getLen()
    return dict(sorted(size_by_uri.items()))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding hidden and marker files, or ``[]`` for a missing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read only the first line of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    codecs = spark._jvm.org.apache.hadoop.io.compress
    codec = codecs.CompressionCodecFactory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    stream = stream if codec is None else codec.createInputStream(stream)
    reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create(spark, path, text.encode())


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"Cannot write {path}")
        )


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` that is deleted when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the given paths along with their file counts, sizes and modification times."""
    digest = hashlib.sha256()
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        metadata = [path]
        if fs.exists(hadoop_path):
            summary = fs.getContentSummary(hadoop_path)
            modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
            metadata += [summary.getFileCount(), summary.getLength(), modified_at]
        digest.update(repr(metadata).encode())
    return digest.hexdigest()[:16]
