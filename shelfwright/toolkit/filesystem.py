"""Basic file operations on any Hadoop-compatible file system."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A path and the Hadoop file system resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def file_times(self) -> dict[str, int]:
        """Return the modification time in milliseconds of every file in this folder, including hidden files."""
        files = (
            status for status in self._fs.listStatus(self._path) if status.isFile()
        )
        return {
            status.getPath().getName(): status.getModificationTime() for status in files
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename this file. Fails if the target exists."""
        target = Location(self._spark, path)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(path)

    def copy_to(self, path: str) -> None:
        """Copy this file to ``path``, which may be on another file system."""
        target = Location(self._spark, path)
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs, self._path, target._fs, target._path, False, self._fs.getConf()
        )

    def gather_partitions(self, target_folder: str, suffix: str) -> None:
        """Move the single part file of each ``column=value`` partition to ``<target_folder>/<value><suffix>``."""
        path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs.mkdirs(path_class(target_folder))
        for status in self._fs.globStatus(path_class(self._path, "*=*/part-*")):
            part_file = status.getPath()
            target = f"{target_folder}/{part_file.toString().split('/')[-2].partition('=')[2]}{suffix}"
            if not self._fs.rename(part_file, path_class(target)):
                raise OSError(f"could not create {target}")

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. Fails if it already exists."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(self.qualified())
        self._fs.deleteOnExit(self._path)

    @contextlib.contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create a folder that is deleted when the ``with`` block completes. Fails if it already exists."""
        self.create_temporary_folder()
        yield
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
