"""File system operations that the DataFrame API does not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def numbered_folders(
        self, base_dir: str, *partition_columns: str
    ) -> list[tuple[int, ...]]:
        """List the integer values of `<column>=<number>` partition directories, nested one level per column."""
        escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", base_dir)
        entries = self._system.globStatus(
            self._path(
                "/".join([escaped_dir, *(f"{name}=*" for name in partition_columns)])
            )
        )
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch the listing as a single `{path,path}` string, which takes one JVM call regardless of its length.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        suffix_pattern = "".join(rf"/{name}=(\d+)" for name in partition_columns)
        return [
            tuple(map(int, match.groups()))
            for match in re.finditer(rf"{suffix_pattern}[,}}]", listing)
        ]

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def read(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if it exists; Hadoop would otherwise move into an existing directory."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"could not publish {target}; is another job writing to the same table?"
            )

    def remove(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._system.delete(self._path(scratch_dir), True)

    def remove_at_exit(self, scratch_dir: str) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(scratch_dir))
