"""Intermediate files, stored in the cluster's shared checkpoint folder to survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from sitemill.sources.files import TemporaryPath

_log = logging.getLogger(__name__)

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTS_TO_COMPACT = 8
_scope: ContextVar[list[TemporaryPath] | None] = ContextVar(
    "working folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the temp directory only in local mode."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(_CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_working_folder(spark: SparkSession, label: str) -> TemporaryPath:
    """Create a folder that is removed when the enclosing `working_tables` block or the application exits."""
    folder = TemporaryPath(spark, get_checkpoint_folder(spark), f"sitemill-{label}")
    folder.create_until_exit()
    if (created_folders := _scope.get()) is not None:
        created_folders.append(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a path in a new working folder."""
    return str(output) if output else f"{create_working_folder(spark, 'output')}/result"


class Checkpoint:
    """The latest state of an iterative job, written as Parquet.

    Writing truncates the lineage and gives the optimizer accurate size statistics, whereas
    estimation errors compound across iterations. Each save deletes the previous checkpoint.
    """

    def __init__(self) -> None:
        self.metrics: dict[str, object] = {}
        self._folder: TemporaryPath | None = None

    def save(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Write `rows` and read them back. `metrics` are aggregates to observe during the write."""
        folder = create_working_folder(rows.sparkSession, "checkpoint")
        written_df, self.metrics = _write(rows, str(folder), metrics)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return written_df


class Journal:
    """An append-only working table for iterative jobs.

    If the journal is read on every iteration, pass a `compact` function that merges rows and sorts
    them by the lookup key. Parts of similar size are then compacted into one, which keeps the part
    count low and rewrites each row only a logarithmic number of times.
    """

    def __init__(self, compact: Callable[[DataFrame], DataFrame] | None = None) -> None:
        self.metrics: dict[str, object] = {}
        self._fold = compact
        self._folder: TemporaryPath | None = None
        self._latest: DataFrame | None = None
        self._sizes: dict[str, int] = {}

    def append(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Append `rows` and read back only those. `metrics` are aggregates to observe during the write."""
        self._folder = self._folder or create_working_folder(
            rows.sparkSession, "journal"
        )
        self._latest, self.metrics = self._add(rows, metrics)
        if self._fold:
            self._fold_newest()
        return self._latest

    def read(self) -> DataFrame:
        return self._scan(self._sizes)

    def _add(
        self, rows: DataFrame, metrics: dict[str, Column]
    ) -> tuple[DataFrame, dict[str, object]]:
        path = f"{self._folder}/{uuid4().hex}"
        written_df, metric_values = _write(rows, path, {**metrics, "_size": count("*")})
        self._sizes[path] = metric_values.pop("_size")
        return written_df, metric_values

    def _fold_newest(self) -> None:
        paths = list(self._sizes)
        sizes = list(self._sizes.values())
        for start in range(len(paths) - _MIN_PARTS_TO_COMPACT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                self._add(self._fold(self._scan(paths[start:])), {})
                self._sizes = {
                    path: size
                    for path, size in self._sizes.items()
                    if path not in paths[start:]
                }
                return

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._latest.sparkSession.read.schema(self._latest.schema).parquet(
            *paths
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that multiple downstream plans can read them without recomputation."""
    return Checkpoint().save(rows)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the working folders created inside the block when it exits.

    Yields a `retain` function. Passing it a DataFrame preserves the folders that the DataFrame
    reads and transfers them to the enclosing block, if any.
    """
    outer_scope = _scope.get()
    created_folders = []
    retained_paths = []

    def retain(rows: DataFrame) -> DataFrame:
        retained_paths.extend(_scanned_paths(rows))
        return rows

    token = _scope.set(created_folders)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for folder in created_folders:
            if not any(folder.name in paths for paths in retained_paths):
                folder.remove()
            elif outer_scope is not None:
                outer_scope.append(folder)


def releases_working_tables(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a function to clean up its working tables, except those that its result reads."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        with working_tables() as retain:
            return retain(compute(*args, **kwargs))

    return wrapper


def _write(
    rows: DataFrame, folder: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, object]]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(folder, mode="append")
    metric_values = observation.get if metrics else {}
    _log.info("wrote %s %s", folder, metric_values or "")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), metric_values


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files right after a write. Spark would otherwise keep them until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _scanned_paths(rows: DataFrame) -> Iterator[str]:
    """Yield the root paths of each file scan in the query plan, as one string per scan."""
    plan = rows._jdf.queryExecution().analyzed()
    for subplan in [plan, *_seq_to_list(plan.subqueriesAll())]:
        for leaf in _seq_to_list(subplan.collectLeaves()):
            is_relation = leaf.nodeName() == "LogicalRelation"
            if (
                is_relation
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                yield leaf.relation().location().rootPaths().mkString(" ")


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
