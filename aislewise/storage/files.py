"""File operations missing from the DataFrame API, for any file system Spark can access."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, text: str) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: SharedPath) -> None:
        """Move this file to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if self._fs.exists(target._path) or not self._fs.rename(
            self._path, target._path
        ):
            raise FileExistsError(
                f"cannot create {target}; is another job writing there?"
            )

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self._fs.exists(self._path):
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
