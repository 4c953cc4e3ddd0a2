"""File utilities for any Hadoop-compatible file system (local, HDFS, S3...)."""

import fnmatch
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SEPARATOR = "/\n/"


class FilePath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file or directory tree, or 0 if any file is not found."""
        try:
            return self._system.getContentSummary(self._path).getLength()
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return 0

    def children(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern; empty if the path is not a directory."""
        if not self._system.isDirectory(self._path):
            return []
        # Join the paths in the JVM, so a long listing takes one Py4J call instead of several per entry.
        statuses = self._system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString(SEPARATOR)
        names = [path.rpartition("/")[2] for path in listing.split(SEPARATOR) if path]
        return fnmatch.filter(names, pattern)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically via a temporary file and a rename. Never overwrites."""
        temp_path = FilePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path)

    def publish(self, temp_path: "FilePath") -> None:
        """Atomically rename a fully written file or directory to this path. Never overwrites."""
        self._system.mkdirs(self._path.getParent())
        if self.exists() or not self._system.rename(temp_path._path, self._path):
            raise FileExistsError(f"another writer has created {self}")

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)
