"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory at ``location``, with its Hadoop ``FileSystem`` exposed as ``files``."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self.files = self.path().getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        """Return the Hadoop ``Path`` of the directory, or of an entry under it."""
        return self._hadoop_path("/".join((self.location, *parts)))

    def holds(self, *parts: str) -> bool:
        """Return whether the directory, or an entry under it, exists."""
        return self.files.exists(self.path(*parts))

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        entries = self.files.listStatus(self.path()) if self.holds() else ()
        return [entry.getPath().getName() for entry in entries]

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry, raising ``OSError`` if ``dst`` exists or the rename fails."""
        if self.holds(dst) or not self.files.rename(self.path(src), self.path(dst)):
            raise OSError(f"cannot rename {src} to {dst} in {self.location}")
