"""File system operations for any path accessible to Spark."""

import io
import re
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import BinaryIO, NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

LOCK_PATIENCE_SECONDS = 60

# Marker, checksum and temporary files that Spark, Hadoop, this library and desktop tools write alongside data files.
_AUXILIARY_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|metadata|common_metadata|spark_metadata|replaced|(started|committed)_\d+|writing-\w+)"
    r"|\.(DS_Store|_.*|.*\.crc|(spark|hive)-staging.*)|[._].*\.(tmp|inprogress)|.*\._COPYING_"
)

_update_lock = threading.Lock()


class FileEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool
    size: int


class Files:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def entries(self, path: str) -> list[FileEntry]:
        """List a directory's direct children, or the file itself. Only auxiliary files are excluded."""
        return sorted(self._entries(path))

    def walk(self, path: str) -> Iterator[FileEntry]:
        """Yield entries recursively. Listing is lazy, so callers can stop early."""
        for entry in self._entries(path):
            yield entry
            if entry.is_folder:
                yield from self.walk(entry.path)

    def files_under(self, path: str) -> list[FileEntry]:
        """Recursively list the files in a directory, or the file itself."""
        return sorted(entry for entry in self.walk(path) if not entry.is_folder)

    def open(self, path: str) -> BinaryIO:
        """Open a file as a seekable binary stream, for reading a header or footer."""
        size = self._fs.getFileStatus(self._path(path)).getLen()
        return io.BufferedReader(_Stream(self._fs.open(self._path(path)), size))

    def read_text(self, path: str) -> str | None:
        """Return the contents of a text file, or None if it does not exist.

        Local files are read directly, because each transfer of more than a few kilobytes from the JVM adds about 40 ms.
        """
        if local_path := self._mounted(path):
            return local_path.read_bytes().decode() if local_path.exists() else None
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, data: bytes, *, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(data)
        finally:
            stream.close()

    def update_text(self, path: str, update_fn: Callable[[str | None], str]) -> None:
        """Atomically replace a small file with the result of applying ``update_fn`` to its contents.

        The new text is staged in ``<path>.lock``, which only one writer can create at a time, preventing lost updates.
        """
        lock_path = f"{path}.lock"
        with _update_lock:
            deadline = time.monotonic() + LOCK_PATIENCE_SECONDS
            while not self._claim(lock_path):
                if time.monotonic() > deadline:
                    raise TimeoutError(
                        f"{lock_path} is held; if no job is writing, a stopped one left it and it can go"
                    )
                time.sleep(0.05)
            try:
                text = update_fn(self.read_text(path))
            except BaseException:
                self.remove(lock_path)
                raise
            self._swap_in(lock_path, path, text.encode())

    def copy(self, source: str, others: "Files", target: str) -> None:
        """Copy a file to ``target`` on the file system ``others``. The caller must own ``target``; it is overwritten."""
        hadoop_copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        hadoop_copy(
            self._fs,
            self._path(source),
            others._fs,
            self._path(target),
            False,
            True,
            self._fs.getConf(),
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> bool:
        """Rename ``source`` to ``target`` unless ``target`` exists. Return whether the rename succeeded."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created in the current run."""
        self._fs.delete(self._path(path), True)

    def _java(self, name: str) -> JavaObject:
        return getattr(self._spark._jvm, name)

    def _entries(self, path: str) -> Iterator[FileEntry]:
        statuses = self._fs.listStatusIterator(self._path(path))
        while statuses.hasNext():
            status = statuses.next()
            full_path = status.getPath().toString()
            if not is_auxiliary_file(name := full_path.rsplit("/", 1)[1]):
                yield FileEntry(name, full_path, status.isDirectory(), status.getLen())

    def _mounted(self, path: str) -> Path | None:
        """Return the local path for a ``file:`` URI, else None. Hadoop cannot atomically create or replace local files."""
        scheme, _, fs_path = self.qualified(path).partition(":")
        return Path(fs_path) if scheme == "file" else None

    def _claim(self, lock_path: str) -> bool:
        try:
            if local_path := self._mounted(lock_path):
                local_path.parent.mkdir(parents=True, exist_ok=True)
                local_path.touch(exist_ok=False)
            else:
                self.write_bytes(lock_path, b"")
        except (FileExistsError, Py4JJavaError) as error:
            if (
                isinstance(error, Py4JJavaError)
                and "Already" not in error.java_exception.getClass().getSimpleName()
            ):
                raise
            return False
        return True

    def _swap_in(self, lock_path: str, path: str, data: bytes) -> None:
        if local_path := self._mounted(lock_path):
            local_path.write_bytes(data)
            local_path.replace(self._mounted(path))
            return
        self.write_bytes(lock_path, data, overwrite=True)
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(lock_path), self._path(path), options)


class _Stream(io.RawIOBase):
    def __init__(self, stream: JavaObject, size: int):
        self._stream, self._size = stream, size

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._stream.getPos(),
            io.SEEK_END: self._size,
        }[whence]
        self._stream.seek(origin + offset)
        return origin + offset

    def readinto(self, buffer: memoryview) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        self._stream.close()
        super().close()


def is_auxiliary_file(name: str) -> bool:
    return bool(_AUXILIARY_FILE_PATTERN.fullmatch(name))


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for tasks, which cannot use the Hadoop client."""
    scheme, host, fs_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups()
    filesystem, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + fs_path


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
