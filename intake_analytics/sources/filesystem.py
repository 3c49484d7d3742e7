"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on shared cluster storage, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted names in the directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        return self.read_bytes().decode() if self.exists() else ""

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(SharedPath):
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        self.location = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._path)
