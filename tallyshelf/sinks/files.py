"""Read and write small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern, in ascending order."""
        return [self._relative(status) for status in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_drafts/{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(final_path.getParent())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"Another run has already written {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")
