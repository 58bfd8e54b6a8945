"""Marker files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cache, partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from shelfcast.errors import MissingTableError

COPY_BLOCK_BYTES = 32 << 20

# Requests to remote storage are I/O-bound.
_CONCURRENT_REQUESTS = 16
_STATUS_GETTERS = (
    ("FileStatus.getPath", "Path.toUri"),
    ("FileStatus.getLen",),
    ("FileStatus.getModificationTime",),
    ("FileStatus.isDirectory",),
)


def generate_unique_name(prefix: str) -> str:
    """Return a file name that is unique across attempts and runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class FileEntry(NamedTuple):
    """Metadata for a listed file. ``name`` is relative to the listed folder; ``modified`` is in epoch milliseconds."""

    name: str
    uri: str
    size: int
    modified: int

    @property
    def path(self) -> str:
        """The full path, percent-decoded."""
        return unquote(self.uri)

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this file because of its name."""
        return any(part.startswith(("_", ".")) for part in self.name.split("/"))


class Folder:
    """A folder accessed through the Hadoop file system for its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._context = spark.sparkContext
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the folder's full URI, with scheme and authority."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the folder's local path, or ``None`` if it is not on a local or mounted file system."""
        return (
            _uri_to_local_path(uri) if (uri := self.uri()).startswith("file:") else None
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def create_scratch(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = generate_unique_name(prefix)
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.child(name)

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the ``with`` block exits."""
        name = generate_unique_name(prefix)
        self._files.mkdirs(self._entry(name))
        try:
            yield self.child(name)
        finally:
            self._files.delete(self._entry(name), True)

    def files(self) -> list[FileEntry]:
        """List all files recursively, including hidden and empty ones. If the path is a file, list only that file.

        Folders at the same depth are listed concurrently. One renamed or deleted mid-listing is treated as empty.
        """
        if not self._files.exists(self._root):
            raise MissingTableError(f"{self.path} does not exist")
        files, folders = [], [""]
        with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
            while folders:
                entries = list(chain.from_iterable(pool.map(self._list, folders)))
                files += (entry for entry, is_folder in entries if not is_folder)
                folders = [
                    f"{entry.name}/" for entry, is_folder in entries if is_folder
                ]
        return sorted(files)

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the entries in the folder, or in one of its subfolders."""
        folder = self._entry(subfolder)
        if not self._files.exists(folder):
            return []
        # Join the paths in the JVM so that fetching a listing of any size takes one Py4J call.
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(folder))
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subfolder."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder. The target must not already exist."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            raise OSError(f"could not create {self.child(new_name)}")

    def copy_in(
        self, sources: Mapping[str, Sequence[FileEntry]]
    ) -> dict[str, FileEntry]:
        """Atomically create each named file by concatenating its source files.

        Between mounted folders, Spark tasks copy blocks in parallel. Other file systems do not support writes at an
        offset or are not accessible to Python workers, so the driver streams the bytes instead.
        """
        temp_names = {name: f"{generate_unique_name('copy')}.tmp" for name in sources}
        uris = [self.uri(), *(file.uri for files in sources.values() for file in files)]
        copy = (
            self._copy_in_tasks
            if all(uri.startswith("file:") for uri in uris)
            else self._copy_as_streams
        )
        self.create()
        copy({temp_names[name]: files for name, files in sources.items()})
        for name, temp_name in temp_names.items():
            self.move(temp_name, name)
        return {
            name: file._replace(name=name)
            for name in sources
            for file, _ in self._list(name)
        }

    def peek(self, files: Sequence[FileEntry], n_bytes: int) -> list[bytes | None]:
        """Return the first ``n_bytes`` of each file, or ``None`` for a file that cannot be opened."""
        with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
            return list(pool.map(partial(self._first_bytes, n_bytes), files))

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = self._entry(generate_unique_name(f"{name}.draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.child(name)}")

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def _copy_in_tasks(self, sources: Mapping[str, Sequence[FileEntry]]) -> None:
        blocks = []
        for name, files in sources.items():
            target = f"{_uri_to_local_path(self.uri())}/{name}"
            offset = 0
            for file in files:
                for start in range(0, file.size, COPY_BLOCK_BYTES):
                    size = min(COPY_BLOCK_BYTES, file.size - start)
                    blocks.append(
                        (
                            _uri_to_local_path(file.uri),
                            start,
                            target,
                            offset + start,
                            size,
                        )
                    )
                offset += file.size
            with open(target, "xb") as temp_file:
                temp_file.truncate(offset)
        if blocks:
            n_tasks = max(
                self._context.defaultParallelism,
                sum(size for *_, size in blocks) // COPY_BLOCK_BYTES,
            )
            self._context.parallelize(blocks, min(n_tasks, len(blocks))).foreach(
                lambda block: _copy_block(*block)
            )

    def _copy_as_streams(self, sources: Mapping[str, Sequence[FileEntry]]) -> None:
        for name, files in sources.items():
            with closing(self._files.create(self._entry(name), False)) as target:
                for file in files:
                    with closing(self._open(file)) as source:
                        source.transferTo(target)

    def _open(self, file: FileEntry):
        path = self._hadoop_path(file.path)
        return path.getFileSystem(self._files.getConf()).open(path)

    def _first_bytes(self, n_bytes: int, file: FileEntry) -> bytes | None:
        try:
            with closing(self._open(file)) as stream:
                return bytes(stream.readNBytes(n_bytes))
        except (Py4JJavaError, IllegalArgumentException):
            return None

    def _list(self, prefix: str) -> list[tuple[FileEntry, bool]]:
        """Return an ``(entry, is_folder)`` pair for each direct child of a folder."""
        try:
            status_seq = self._jvm.scala.Predef.genericWrapArray(
                self._files.listStatus(self._entry(prefix))
            )
        except Py4JJavaError:
            if self.has(prefix):
                raise
            return []
        statuses = getattr(
            self._jvm, "scala.jdk.javaapi.CollectionConverters"
        ).asJavaCollection(status_seq)
        columns = (
            _map_jvm_getters(self._context, statuses, getters)
            for getters in _STATUS_GETTERS
        )
        entries = []
        for uri, size, modified, is_folder in zip(*columns, strict=True):
            name = prefix + unquote(uri.rpartition("/")[2])
            entry = FileEntry(
                name, uri.replace(":///", ":/", 1), int(size), int(modified)
            )
            entries.append((entry, is_folder == "true"))
        return entries


def _map_jvm_getters(context: SparkContext, items, getters: Sequence[str]) -> list[str]:
    """Apply a chain of getters to each item and return the results as strings, in a constant number of Py4J calls."""
    values = getattr(context._jvm, "java.util.ArrayList")(items)
    for getter in getters:
        values.replaceAll(_getter_to_jvm_function(context, getter))
    joined = getattr(context._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\0", values
    )
    return joined.split("\0") if joined else []


@cache
def _getter_to_jvm_function(context: SparkContext, getter: str):
    """Wrap a getter of a class in ``org.apache.hadoop.fs`` as a JVM function, like a Java method reference."""
    java, (class_name, method_name) = context._jvm.java, getter.split(".")
    method = getattr(
        context._jvm, f"org.apache.hadoop.fs.{class_name}"
    )._java_lang_class.getMethod(method_name, None)
    handle = java.lang.invoke.MethodHandles.publicLookup().unreflect(method)
    operator = java.util.function.UnaryOperator._java_lang_class
    return java.lang.invoke.MethodHandleProxies.asInterfaceInstance(operator, handle)


def _uri_to_local_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _copy_block(
    source: str, source_offset: int, target: str, target_offset: int, size: int
) -> None:
    """Copy a byte range to a fixed offset in the target, so task retries are idempotent."""
    with open(source, "rb") as reader, open(target, "r+b") as writer:
        reader.seek(source_offset)
        writer.seek(target_offset)
        if writer.write(reader.read(size)) != size:
            raise OSError(f"{source} has become shorter since it was listed")
