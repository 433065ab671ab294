"""Small-file I/O through the Hadoop FileSystem API, for any file system that Spark supports."""

import uuid
from os import PathLike

from pyspark.sql import SparkSession

Location = str | PathLike


class Folder:
    """A folder that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: Location):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root_path)
        self.uri = self._root.toString()

    def path(self, name: str) -> str:
        """Resolve a name to a fully qualified URI. Already qualified URIs are left unchanged."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the entries of a subfolder, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path(name))

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class RemovableFolder:
    """A uniquely named folder owned by this run, and so the only kind that is safe to delete."""

    def __init__(self, owner: Folder, parent: str):
        self._owner = owner
        self.name = f"{parent}/{uuid.uuid4().hex}"
        self.uri = owner.path(self.name)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._owner._files.delete(self._owner._child(self.name), True)

    def discard_on_exit(self) -> None:
        """Create the folder and register it for deletion on exit."""
        path = self._owner._child(self.name)
        self._owner._files.mkdirs(path)
        self._owner._files.deleteOnExit(path)
