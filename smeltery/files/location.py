"""Paths on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import os
import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A Hadoop file or directory path. For listings and small files, never table data."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | Location):
        self.spark = spark
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._parse(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()
        self._made_here = False

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The path as Spark reports it in `_metadata.file_path`."""
        return self._parse(self.path).toUri().toString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, for use with Spark readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def stream_path(self) -> str:
        """The streaming source path. Rejects glob characters, which make Spark read files twice."""
        if self.pattern != self.path:
            raise ValueError(
                f"cannot stream from a path with wildcard characters: {self}"
            )
        return self.path

    def new_child(self, prefix: str) -> Location:
        """Return a unique child path. Only paths created this way can be discarded."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child._made_here = True
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._parse(self.path))

    def make_folder(self) -> Location:
        if not self.exists():
            self._fs.mkdirs(self._parse(self.path))
        return self

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def partitions(self) -> dict[str, Location]:
        """Return the partition directories, keyed and sorted by partition value."""
        names = {
            unquote(name.partition("=")[2]): name
            for name in self.names()
            if "=" in name
        }
        return {value: self / names[value] for value in sorted(names)}

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._parse(self.path)).getLength()

    def read_text(self) -> str:
        with closing(self._fs.open(self._parse(self.path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_first_line(self) -> str:
        io = self.spark._jvm.java.io
        with closing(self._fs.open(self._parse(self.path))) as stream:
            return (
                io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()
                or ""
            )

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._parse(self.path), False)) as stream:
            stream.write(text.encode())

    def set_modified(self, epoch_seconds: float) -> None:
        self._fs.setTimes(self._parse(self.path), int(epoch_seconds * 1000), -1)

    def publish_as(self, target: Location) -> Location:
        """Atomically rename this path to `target`. Never overwrites an existing path."""
        destination = self._parse(target.path)
        if self._fs.exists(destination):
            raise FileExistsError(target.path)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._parse(self.path), destination):
            raise OSError(f"could not rename {self} to {target}")
        renamed = copy.copy(self)
        renamed.path = target.path
        return renamed

    def discard(self) -> None:
        """Recursively delete this path, which must be at or under a `new_child` of this run."""
        self._fs.delete(self._own_path(), True)

    def discard_on_exit(self) -> None:
        """Like `discard`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._own_path())

    def _own_path(self):
        if not self._made_here:
            raise PermissionError(f"{self} was not made by this run")
        return self._parse(self.path)

    def _entries(self):
        return self._fs.listStatus(self._parse(self.path)) if self.exists() else []
