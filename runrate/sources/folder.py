"""File system operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether the named entry exists and is a file."""
        return self.has(name) and self._fs.getFileStatus(self._child(name)).isFile()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def write_text(self, name: str, content: str) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        target = self._child(name)
        temp_name = f".{name}.{uuid4().hex}"
        self.write_text(temp_name, content)
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(target.toString())

    def _child(self, name: str):
        return self._hadoop.fs.Path(self._path, name)


class OwnedFolder(Folder):
    """A new, uniquely named folder that only its owning instance can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        self.location = f"{parent}/{self.name}"
        super().__init__(spark, self.location)

    def remove(self, entry: str = "") -> None:
        """Recursively delete the folder, or only ``entry`` if given."""
        self._fs.delete(self._child(entry) if entry else self._path, True)
        if not entry:
            self._fs.cancelDeleteOnExit(self._path)


class TemporaryFolder(OwnedFolder):
    """A folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "runrate-")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
