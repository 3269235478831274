"""Directory operations that Spark does not expose, for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Partition column of the `version=N` subdirectories that logs and tables write to.
VERSION_COLUMN = "version"


class Folder:
    """A directory identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a local or OS-mounted file system (the `file` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def numbered(self, prefix: str | None = None) -> list[int]:
        """Return N for each entry named `prefix=N` (or `N` if no prefix), in ascending order."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as a single string to avoid one JVM call per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        pattern = rf"{prefix}=(-?\d+)" if prefix else r"(\d+)(?:\.compact)?"
        return sorted(map(int, re.findall(rf"/{pattern}[,}}]", listing)))

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
