"""Folder operations on any Hadoop file system configured for the Spark session."""

import fnmatch
import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI, with the few file operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob pattern. Listing a file yields its own name."""
        if not self.exists():
            return []
        paths = self._paths_of(self._file_system.listStatus(self._hadoop_path))
        return sorted(
            fnmatch.filter([path.rpartition("/")[2] for path in paths], pattern)
        )

    def hidden_entries(self) -> list[str]:
        """Recursively list the URIs of entries whose names start with a dot or an underscore."""
        hidden = []
        level = Folder(self.spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri))
        while paths := self._paths_of(
            self._file_system.globStatus((level / "*")._hadoop_path)
        ):
            hidden += [
                path for path in paths if path.rpartition("/")[2].startswith((".", "_"))
            ]
            level /= "[^._]*"
        return hidden

    def _paths_of(self, statuses: JavaObject) -> list[str]:
        # Join the paths in the JVM: fetching them one by one takes minutes on a large table.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return [
            path
            for path in _to_scala_seq(self.spark, paths).mkString("\0").split("\0")
            if path
        ]

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._file_system.open(file._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp = self / f".{name}.{uuid.uuid4().hex}"
        file = self / name
        stream = self._file_system.create(temp._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file.exists() or not self._file_system.rename(
            temp._hadoop_path, file._hadoop_path
        ):
            raise FileExistsError(file.path)

    def create(self) -> None:
        """Create this folder, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)

    def temporary_child(self) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self.new_child("personmonth")
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    def new_child(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        child = OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        child.create()
        return child


class OwnFolder(Folder):
    """A folder created by the current run. A run only ever deletes folders that it created."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def get_input_paths(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, without copying the list into Python."""
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )
