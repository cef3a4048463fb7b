"""Size-based heuristics for partition counts, bucket counts and broadcasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast

_MIN_TASK_BYTES = 64 * 1024
_MAX_TASK_BYTES = 128 * 1024**2
_LARGEST_BROADCAST = 16 * 1024**2
_BUCKET_BYTES = 1024**3
_MIN_BUCKETS = 8
_MAX_BUCKETS = 16_384


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`. Sources of unknown size count as zero."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Choose a task count: one per core, fewer for tiny inputs and more if tasks would be too large."""
    input_bytes = estimate_input_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_cores, input_bytes // _MIN_TASK_BYTES + 1),
        input_bytes // _MAX_TASK_BYTES,
    )


def repartition_if_small(
    rows: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table across cores before expensive per-row work.

    A table with far fewer row groups than cores leaves cores idle. Larger tables are returned
    unchanged, so this adds no shuffle at scale. `keys` must not be skewed. Streaming DataFrames
    have no size estimate, so pass a table of comparable size as `sized_like`.
    """
    sizing_df = rows if sized_like is None else sized_like
    num_tasks = estimate_task_count(sizing_df)
    num_row_groups = estimate_input_bytes(sizing_df) // _MAX_TASK_BYTES + 1
    return (
        rows.repartition(num_tasks, *keys) if num_tasks >= 2 * num_row_groups else rows
    )


def repartition_by_size(rows: DataFrame, bytes_per_task: int, *keys: str) -> DataFrame:
    """Repartition to at most about `bytes_per_task` of input per task before memory-intensive work.

    A scan can't split a row group across tasks, so this requires a shuffle, which replaces that of an
    immediately preceding `repartition_if_small`. `keys` must not be skewed.
    """
    num_tasks = estimate_input_bytes(rows) // bytes_per_task + 1
    return (
        rows.repartition(max(num_tasks, estimate_task_count(rows)), *keys)
        if num_tasks > 1
        else rows
    )


def repartition_for_write(
    rows: DataFrame, *partition_cols: str, part: Column | None = None
) -> DataFrame:
    """Repartition so that small output partitions get one file and large ones are split across tasks.

    Splitting by size requires adaptive query execution, which stateful streaming disables. Without
    it, output partitions are split by the caller's `part` expression, if given.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *partition_cols)
    keys = partition_cols if part is None else (*partition_cols, part)
    return rows.repartition(*keys) if keys else rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source files are small enough. `df` must be read directly from files."""
    return broadcast(df) if 0 < estimate_input_bytes(df) <= _LARGEST_BROADCAST else df


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count for a keyed table built from `rows`, at about one bucket per gigabyte."""
    return min(
        max(estimate_input_bytes(rows) // _BUCKET_BYTES, _MIN_BUCKETS), _MAX_BUCKETS
    )
