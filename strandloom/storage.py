"""Path and metadata operations on any file system available to the Spark session."""

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_collections import JavaArray
from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

MAX_PARALLEL_CALLS = 16

_own_scratch_folders: set[str] = set()


def parallel_map(func: Callable[[Any], Any], items: Collection) -> list:
    """Apply ``func`` to each item using a thread pool, since remote storage calls are I/O-bound."""
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


class Storage:
    """Wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _paths(self, statuses: JavaArray) -> list[str]:
        """Return the paths in a listing, fetched in bulk to avoid a JVM round trip per entry."""
        paths = self._jvm.scala.collection.mutable.ArraySeq.make(
            self._hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return list(filter(None, paths.mkString("\0").split("\0")))

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def uri(self, path: str) -> str:
        """Return the qualified path as a URI with special characters escaped."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def size(self, path: str) -> int:
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def children(self, folder: str) -> list[str]:
        """List the names in a directory, excluding hidden and marker files.

        Names are sorted by length first, so numbered files are in numeric order. A missing directory is treated as empty.
        """
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        names = (
            path.rpartition("/")[2] for path in self._paths(fs.listStatus(hadoop_path))
        )
        return sorted(
            (name for name in names if not name.startswith(("_", "."))),
            key=lambda name: (len(name), name),
        )

    def parts(self, path: str) -> list[str]:
        """List the qualified paths of a directory's part files in order, or just ``path`` if it is a file."""
        fs, hadoop_path = self._resolve(path)
        full_path = self.qualified(path)
        return (
            [f"{full_path}/{name}" for name in self.children(path)]
            if fs.getFileStatus(hadoop_path).isDirectory()
            else [full_path]
        )

    def entries(self, folder: str) -> list[tuple[str, bool, int | None, int]]:
        """Return ``(path, is_dir, size, mtime)`` for each directory entry, with ``mtime`` in microseconds."""
        fs, hadoop_path = self._resolve(folder)
        statuses, entries = fs.listStatus(hadoop_path), []
        for i, path in enumerate(self._paths(statuses)):
            is_dir = (status := statuses[i]).isDirectory()
            entries.append(
                (
                    path,
                    is_dir,
                    None if is_dir else status.getLen(),
                    1000 * status.getModificationTime(),
                )
            )
        return entries

    def read_range(self, path: str, offset: int, length: int) -> bytes:
        """Read ``length`` bytes starting at ``offset``, or fewer if the end of the file is reached."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_small(self, path: str) -> str:
        """Read a small file, such as saved settings, into a string."""
        return self.read_range(path, 0, 2**31 - 1).decode()

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a small new file. Existing files are never overwritten."""
        fs, hadoop_path = self._resolve(path)
        self.require_free(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        fs, target_path = self._resolve(target)
        self.require_free(target)
        fs.mkdirs(target_path.getParent())
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            # Don't move the checksum file: it would make the output unreadable once a user edits the output.
            fs = fs.getRawFileSystem()
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def scratch_folder(self, parent: str) -> str:
        """Create a scratch directory that is deleted when the application exits."""
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _own_scratch_folders.add(path)
        return path

    def discard_scratch(self, paths: list[str]) -> None:
        """Delete tables in this application's ``scratch_folder``. Raises ``ValueError`` for any other path."""
        for path in paths:
            if path.rpartition("/")[0] not in _own_scratch_folders:
                raise ValueError(f"{path} is not a scratch table of this application")
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden directory for staging output and delete it when the block exits."""
        path = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def require_free(self, path: str) -> None:
        """Raise ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already; choose a new output folder")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
