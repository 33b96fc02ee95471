"""Small-file operations through the Hadoop FileSystem API (local, HDFS or an object store)."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Larger JVM responses are sent in two parts, with a 40 ms delayed-ACK wait in between.
_CHUNK_BYTES = 4096


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on exit. Use only on a temporary directory this application just created."""
        self._system.deleteOnExit(self._path)

    def location(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b"")).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{name} already exists in {self.location()}")
