"""Folder listing and small text file I/O on any file system that Spark can access."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def uri_to_path(uri: str) -> str:
    """What a reader must be given to open just the file that ``_metadata.file_path`` shows as ``uri``."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, which PySpark has no public API for."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def make_folder(self, path: str, temporary: bool = False) -> None:
        """Create a folder, raising if it already exists. A ``temporary`` folder is deleted on application exit."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")
        self._own_folders.add(path)
        if temporary:
            self._system.deleteOnExit(self._path(path))

    def made(self, folder: str) -> bool:
        """Return whether this instance created ``folder``."""
        return folder in self._own_folders

    def remove_from_own_folder(self, folder: str, name: str) -> None:
        """Delete an entry from ``folder``, raising unless this instance created the folder."""
        if not self.made(folder):
            raise PermissionError(f"{folder} was not made by this run")
        self._system.delete(self._path(f"{folder}/{name}"), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.unfinished")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
