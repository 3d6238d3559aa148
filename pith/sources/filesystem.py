"""File system operations that DataFrame readers and writers don't provide.

They use the session's Hadoop configuration, so they accept every URI that Spark does.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_empty_file(self) -> bool:
        """Return whether the path is a zero-byte file."""
        return (
            self._system.isFile(self._path) and self._system.getLength(self._path) == 0
        )

    def subfolders_holding(self, file_name: str) -> list[str]:
        """List the names of the immediate subfolders that contain ``file_name``."""
        matches = self._system.globStatus(self._path.suffix(f"/*/{file_name}")) or []
        return [match.getPath().getParent().getName() for match in matches]

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves without the session's configuration."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def home(self) -> str:
        """Return the user's home directory on this file system."""
        return self._system.getHomeDirectory().toString()


class TemporaryFolder(Location):
    """A folder created by this application and deleted when it exits."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(uri)
        self.uri = uri
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self, name: str) -> None:
        """Recursively delete an entry in this folder without waiting for application exit."""
        self._system.delete(self._path.suffix(f"/{name}"), True)
