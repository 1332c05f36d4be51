"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import re
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import SparkSession


def escape_globs(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return Hadoop's `Path`, `FileUtil` and configuration, cached to avoid many JVM calls."""
    package = context._jvm.org.apache.hadoop.fs
    return package.Path, package.FileUtil, context._jsc.hadoopConfiguration()


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._parse, self._utilities, hadoop_conf = _get_hadoop_handles(
            spark.sparkContext
        )
        hadoop_path = self._parse(str(path))
        self._fs = hadoop_path.getFileSystem(hadoop_conf)
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._name

    @cached_property
    def _name(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, matching the format of `_metadata.file_path`."""
        return self._parse(str(self)).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if the path is not an existing file."""
        return (
            self._fs.getFileStatus(self._path).getLen()
            if self._fs.isFile(self._path)
            else None
        )

    def children(self) -> list[str]:
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Move to `target` with a single rename. Fails if the target already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def copy_to(self, target: "Location") -> None:
        """Copy the file or folder by streaming its contents. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        copy_args = self._fs, self._path, target._fs, target._path
        self._utilities.copy(*copy_args, False, self._fs.getConf())

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Immediately delete a folder created by `make_temporary_folder`. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)
