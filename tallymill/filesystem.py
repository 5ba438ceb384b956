"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on the local disk, HDFS or an object store, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the directory does not exist."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others, or None if nothing matches."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file by writing a temp file and renaming it, so readers never see a partial write."""
        temp_path = self._path_class(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def move_to(self, path: str) -> None:
        """Move the file or directory to ``path``, which must not already exist."""
        target = self._path_class(path)
        self._fs.mkdirs(self._fs.makeQualified(target).getParent())
        self._rename(self._path, target)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def delete(self) -> None:
        self._fs.delete(self._path, True)

    def _rename(self, source, target) -> None:
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )

    def _entries(self, pattern: str):
        return self._fs.globStatus(self._path_class(self._path, pattern)) or []
