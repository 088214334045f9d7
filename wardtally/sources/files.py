"""File utilities for any file system Spark is configured to use (HDFS, object storage or local)."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path segments to `base_path`, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory on the cluster's file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._system, self._root = resolve_hadoop_path(spark, self.path)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = join("_drafts", uuid4().hex)
        stream = self._system.create(self._at(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, name)

    def move(self, name: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._at(target).getParent())
        if self.exists(target):
            raise FileExistsError(
                f"{join(self.path, target)} already exists; is another job writing there?"
            )
        if not self._system.rename(self._at(name), self._at(target)):
            raise OSError(
                f"Could not move {join(self.path, name)} to {join(self.path, target)}"
            )

    def _at(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")
