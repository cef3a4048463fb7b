"""Access shared storage from Spark tasks, where only PyArrow file systems are available."""

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from sitemill.sources.files import Location

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {
    **{scheme: scheme for scheme in ("file", "hdfs", "viewfs", "gs", "abfs", "abfss")},
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
}


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a URI for use in tasks. Fail fast with ValueError if its scheme is unsupported."""
    uri = Location(spark, path).uri
    to_arrow_uri(uri)
    return uri


def open_location(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI from `resolve_task_uri`."""
    return FileSystem.from_uri(to_arrow_uri(uri))


def to_arrow_uri(uri: str) -> str:
    scheme, _, rest = uri.partition(":")
    if scheme not in _SCHEMES:
        raise ValueError(
            f"tasks can't open {uri}; use one of the schemes {', '.join(_SCHEMES)}"
        )
    return f"{_SCHEMES[scheme]}:{rest}"
