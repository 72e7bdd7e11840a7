"""File utilities for any file system that Spark is configured for (local, HDFS, S3, ...)."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches the string form of a Hadoop FileStatus for a regular file.
_FILE_STATUS = re.compile(
    r"; isDirectory=false;.*; modification_time=(?P<modified>-?\d+);"
)
# Staging paths that this library and Spark use for uncommitted output.
_TEMP_PATH_PATTERN = re.compile(r"/(_draft-[0-9a-f]+|_temporary)(/|\Z)")
# Renames are I/O-bound, so run this many concurrently.
_PARALLEL_MOVES = 16


def literal_path(path: str) -> str:
    """Escape glob characters, which Spark's readers would otherwise expand."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Hadoop client for paths, listings and small text files. Data goes through Spark's readers."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def resolve(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI of a path."""
        fs, hadoop_path = self.resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.isFile(hadoop_path)

    def require(self, path: str, description: str) -> None:
        """Raise ``FileNotFoundError`` unless the path exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"{description} does not exist: {path}")

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self.resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        names = map(posixpath.basename, self._paths_of(fs.listStatus(hadoop_path)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified_times(self, folder: str) -> Iterator[tuple[str, int]]:
        """Recursively yield each file's path and modification time in milliseconds.

        Skips uncommitted output. Unlike Spark's listing, includes names starting with ``_`` or a dot.
        """
        fs, hadoop_path = self.resolve(folder)
        root = fs.makeQualified(hadoop_path).toString().rstrip("/")
        pattern = f"{literal_path(root)}/*"
        while paths := self._paths_of(
            statuses := fs.globStatus(self._path_class(pattern))
        ):
            for path, status in zip(paths, self._as_texts(statuses), strict=True):
                file_match = _FILE_STATUS.search(status)
                if file_match and not _TEMP_PATH_PATTERN.search(
                    path.removeprefix(root)
                ):
                    yield path, int(file_match["modified"])
            pattern += "/*"

    def readable(self, path: str) -> str:
        """Return a path that Spark can read, even if ``path`` is a hidden file.

        Hidden files are mounted under a visible alias using Hadoop ViewFs.
        """
        name = posixpath.basename(path)
        if not name.startswith(("_", ".")) or not self.is_file(path):
            return path
        view = f"view{uuid.uuid4().hex}"
        alias = "/file" + re.sub(r"[^\w.]", "-", name, flags=re.A)
        self._configuration.set(
            f"fs.viewfs.mounttable.{view}.link.{alias}", self.uri(path)
        )
        return f"viewfs://{view}{alias}"

    def sizes(self, path: str) -> dict[str, int]:
        """Return the size in bytes of a file, or of each entry in a folder, keyed by name."""
        fs, hadoop_path = self.resolve(path)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in fs.listStatus(hadoop_path)
        }

    def walk(self, folder: str) -> list[str]:
        """Recursively list non-hidden files. Meant for small trees, such as a folder of SQL files."""
        paths = []
        for name in self.names(folder):
            path = f"{folder}/{name}"
            paths.extend([path] if self.is_file(path) else self.walk(path))
        return paths

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise instead of overwriting an existing target."""
        fs, destination = self.resolve(target)
        if fs.exists(destination):
            raise FileExistsError(f"Refusing to replace {target}")
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._path_class(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Rename each source to its target in parallel. If one fails, others may have moved."""
        if len(set(moves.values())) < len(moves):
            raise ValueError("Two paths cannot be moved to the same place")
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(self.move, moves, moves.values()))

    @contextmanager
    def draft(self, folder: str) -> Iterator[str]:
        """Yield a unique staging path in ``folder``, with a hidden name that readers skip.

        Anything left at the staging path is deleted on exit.
        """
        path = f"{folder}/_draft-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            fs, hadoop_path = self.resolve(path)
            fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        """Read a UTF-8 file, stripping the byte order mark if present."""
        self.require(path, "The file")
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write UTF-8 text to a file in a staging location."""
        fs, hadoop_path = self.resolve(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new UTF-8 file."""
        with self.draft(posixpath.dirname(path)) as staging_path:
            self.write_text(staging_path, text)
            self.move(staging_path, path)

    def _paths_of(self, statuses) -> list[str]:
        if statuses is None:
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        return self._as_texts(file_util.stat2Paths(statuses))

    def _as_texts(self, java_array) -> list[str]:
        """Convert a Java array to strings, joining in the JVM to avoid per-element Py4J calls."""
        joined = (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(java_array)
            .mkString("\0")
        )
        return joined.split("\0") if joined else []
