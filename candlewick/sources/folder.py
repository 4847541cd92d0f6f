"""Folder listing and small JSON metadata files on any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._here = self._hadoop_path(path)
        self._fs = self._here.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self._fs.exists(self._here):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._here)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        """Return whether an entry exists at the given relative path."""
        return self._fs.exists(self._entry(name))

    def uri(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._here).toString()

    def read_note(self, name: str) -> dict:
        """Read and parse a JSON metadata file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_note(self, name: str, content: dict) -> None:
        """Atomically write a new JSON metadata file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to another relative path, which must not already exist."""
        if self.holds(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(
                f"another writer has already added {self.path}/{new_name}"
            )

    def _entry(self, name: str):
        return self._hadoop_path(self._here, name)


class TemporaryFolder(Folder):
    """A new subfolder that is deleted when the Spark application exits, or by :meth:`discard`."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/candlewick-{uuid4().hex}")
        self._fs.mkdirs(self._here)
        self._fs.deleteOnExit(self._here)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._here, True)
        self._fs.cancelDeleteOnExit(self._here)
