"""File utilities for any file system that Spark can access."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API. Each path's scheme selects the file system."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def absolute(self, path: str) -> str:
        """Return the fully qualified `path`, which is independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the entries directly under `directory`."""
        fs, hadoop_path = self._locate(directory)
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last match for the glob `pattern` in sort order, or None."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if `path` exists."""
        fs, temp_path = self._locate(f"{path}.{uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists(path) and fs.rename(temp_path, self._path(path))

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class TemporaryFolder(HadoopFileSystem):
    """A randomly named temporary directory under `parent`. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark)
        self.path = f"{parent}/{prefix}-{uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, hadoop_path = self._locate(self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        fs, hadoop_path = self._locate(self.path)
        # Hadoop ignores deleteOnExit for a path that does not exist yet.
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
