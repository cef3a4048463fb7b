"""Row selection: top-k per group, latest record per key, sampling and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024
_SPARE_ROWS = 64


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based rank in `place`. `order_by` must have no ties.

    A hot group is never shuffled to one task in full. Spark plans a partial `WindowGroupLimit`, so
    each task keeps `k` rows per group before the shuffle. If `k` exceeds that rule's threshold,
    a salted top-k pass reduces the groups first.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).filter(col("place") <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_k(df, *keys, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    return take_top_k(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version_cols` for each key."""
    return first_per_key(df, keys, [desc(column) for column in version_cols])


def hash_sample(
    df: DataFrame, id_col: str, max_rows: int, total_rows: int, seed: int
) -> DataFrame:
    """Sample up to `max_rows` of `total_rows` rows, in a random order that depends only on the seed and IDs."""
    bucket = pmod(xxhash64(lit(seed), id_col), lit(max(total_rows, 1)))
    return (
        df.filter(bucket < 2 * max_rows + _SPARE_ROWS)
        .orderBy(bucket, id_col)
        .limit(max_rows)
    )


def deduplicate_records(
    df: DataFrame, id_col: str, *columns: Column | str
) -> DataFrame:
    """Select the ID and the given columns, dropping duplicate deliveries of a record.

    Duplicates are identical in all columns, so only the columns the caller needs are shuffled.
    Each task deduplicates its own rows before the shuffle.
    """
    return df.select(id_col, *columns).distinct()
