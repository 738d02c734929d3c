"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self) -> tuple[str, str, str]:
        """Return the URI scheme, authority (host or bucket) and absolute path."""
        uri = self._system.makeQualified(self._at("")).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        entries = self._system.listStatus(self._at(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_subfolder(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolders(Folder):
    """A directory that allocates unique subdirectory names and deletes only those it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._own: set[str] = set()

    def new_name(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own.add(name)
        return name

    def discard(self, names: Iterable[str]) -> None:
        """Delete the given subdirectories, skipping any that this instance did not allocate."""
        for name in self._own.intersection(names):
            self._system.delete(self._at(name), True)
            self._own.remove(name)

    def discard_all_but(self, names: Iterable[str]) -> None:
        self.discard(self._own.difference(names))
