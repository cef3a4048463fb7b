"""A commit log of versioned JSON files, each describing one snapshot of stored state."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from sitemill.sources.files import Location


class CommitLog:
    """Commit files under `path/commits`. Versions start at 1 and must remain contiguous.

    The latest version is found by exponential and binary search, so opening a log of a million
    commits takes about forty existence checks and no directory listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        versions = range(upper_bound // 2 + 1, upper_bound)
        self.version = upper_bound // 2 + bisect_left(
            versions, True, key=lambda n: not self._file(n).exists()
        )

    def latest(self) -> dict | None:
        return (
            json.loads(self._file(self.version).read_text()) if self.version else None
        )

    def append(self, state: dict) -> None:
        """Commit `state` as the next version. Fails if a concurrent writer has already committed that version."""
        self._file(self.version + 1).write_text(json.dumps(state))
        self.version += 1

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/commits/{version:010}.json")
