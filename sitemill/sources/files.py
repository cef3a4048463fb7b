"""Basic file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create this file atomically. Raises `FileExistsError` if it already exists."""
        with self.published() as staging_path:
            with closing(
                self._fs.create(Location(self._spark, staging_path)._path, False)
            ) as stream:
                stream.write(text.encode())

    @contextmanager
    def published(self) -> Iterator[str]:
        """Yield a hidden sibling staging path and rename it to this path if the block succeeds.

        A failed block leaves no output at this path, and existing data is never overwritten.
        """
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        parent = self._fs.makeQualified(self._path).getParent().toString()
        staging_path = TemporaryPath(self._spark, parent, f"_{self._path.getName()}")
        try:
            yield str(staging_path)
            if self.exists() or not self._fs.rename(staging_path._path, self._path):
                raise FileExistsError(f"{self} was created by another run")
        finally:
            staging_path.remove()


class TemporaryPath(Location):
    """A new, uniquely named path. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.removesuffix('/')}/{prefix}-{uuid4().hex}")

    def remove(self, child: str | None = None) -> None:
        """Recursively delete this path, or only `child` if given."""
        path = self._path.suffix(f"/{child}") if child else self._path
        self._fs.delete(path, True)
        self._fs.cancelDeleteOnExit(path)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
