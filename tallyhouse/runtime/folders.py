"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory with support for marker files: empty files that Spark's readers ignore."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def locate(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this directory."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path

    def qualified(self) -> Folder:
        """Return this directory with a fully qualified path, including scheme and authority."""
        file_system, path = self.locate()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self.locate()
        return file_system.exists(path)

    def create(self) -> None:
        file_system, path = self.locate()
        file_system.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename this directory or file to ``target``, which must not already exist."""
        file_system, path = self.locate()
        if target.exists() or not file_system.rename(path, target.locate()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def children(self) -> list[Folder]:
        file_system, path = self.locate()
        if not file_system.exists(path):
            return []
        return [
            self / status.getPath().getName() for status in file_system.listStatus(path)
        ]

    def mark(self, name: str) -> None:
        file_system, path = (self / f"_{name}").locate()
        file_system.create(path, True).close()

    def is_marked(self, name: str) -> bool:
        return (self / f"_{name}").exists()
