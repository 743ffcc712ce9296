"""Read and write small metadata files on any file system that Spark can write to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._locate(name))

    def entries(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.child(name)} was written by another run")

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
