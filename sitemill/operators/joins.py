"""Joins that handle key skew on the left side."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sitemill.plans.evaluation import any_of
from sitemill.plans.sizing import (
    broadcast_if_small,
    fits_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)
from sitemill.plans.workspace import Checkpoint

_KEY_SAMPLE_INTERVAL = 16
_MIN_SAMPLE_COUNT = 8
_MAX_PUSHDOWN_KEYS = 1_000
# For longer IN lists, Parquet prunes pages using only the list's min and max.
_KEYS_PER_LIST = 10
# Below this size, a full scan is faster than collecting the keys for pushdown.
_PUSH_FROM_BYTES = 32 * 1024**2


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `rows` to `lookup_df`, which should have few rows per key.

    No broadcast is forced: Spark broadcasts `lookup_df` only if its size is under the session's
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed
    partitions across tasks.

    AQE can split a skewed join only if both sides come directly from a shuffle. A table that was just
    aggregated by the join keys would keep its partitioning, leaving a hot key in a single task.
    Null-safe equality prevents this because it partitions on expressions other than the bare keys.
    """
    aliases = {
        key: f"_their_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = expr(
        " AND ".join(
            f"`{left_key}` <=> `{right_key}`" for left_key, right_key in aliases.items()
        )
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a `lookup_join` that salts hot keys, regardless of the session's skew join settings.

    A key with more than one partition's share of `rows` gets one salt per share. Its rows are
    salted by the hash of `salt_cols`, and its `lookup_df` rows are replicated for each salt.
    There are fewer such keys than partitions, which bounds the broadcast of their hashes.
    Key frequencies are estimated in a separate scan, so `rows` should be cheap to read twice.
    Salting is skipped if Spark will broadcast `lookup_df`.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, keys, how)
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    sample = rows.filter(pmod(F.hash(*salt_cols), lit(_KEY_SAMPLE_INTERVAL)) == 0)
    counts = sample.groupBy(key_hash.alias("_hot")).count()
    rows_per_partition = counts.agg(
        F.sum("count") / get_shuffle_partitions(rows.sparkSession)
    ).scalar()
    num_salts = ceil(
        col("count") / greatest(rows_per_partition, lit(_MIN_SAMPLE_COUNT))
    )
    checkpoint = Checkpoint()
    hot_keys = checkpoint.save(
        counts.select("_hot", num_salts.alias("_salts")).filter("_salts > 1"),
        keys=count("*"),
    )
    if not checkpoint.metrics["keys"]:
        return lookup_join(rows, lookup_df, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*salt_cols), num_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def probe(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or semi `lookup_join` on `large_df` whose cost scales with the materialized `lookup_df`.

    If `lookup_df` is small enough to broadcast, `large_df` isn't shuffled. If it has few rows and the
    files of `large_df` are sorted by the first key, only pages that may contain a match are read.
    """
    if (
        filters := build_pushdown_filters(
            estimate_input_bytes(large_df), lookup_df, keys[0], lit(0)
        )
    ) is not None:
        large_df = large_df.filter(any_of(list(filters.values())))
    return lookup_join(large_df, broadcast_if_small(lookup_df), keys, how)


def build_pushdown_filters(
    table_bytes: int, keys_df: DataFrame, key: str, group: Column
) -> dict[object, Column] | None:
    """Build a Parquet pushdown filter on the `key` values of each `group` in `keys_df`.

    Return None if a key is null, or if there are too many keys or the scanned table is too small to benefit.
    """
    if table_bytes < _PUSH_FROM_BYTES:
        return None
    # Hex encoding lets values of any type round-trip, even if they contain arbitrary bytes.
    rows = keys_df.select(group, F.hex(col(key).cast("string"))).take(
        _MAX_PUSHDOWN_KEYS + 1
    )
    if len(rows) > _MAX_PUSHDOWN_KEYS or any(value is None for _, value in rows):
        return None
    literals = defaultdict(list)
    key_type = dict(keys_df.dtypes)[key]
    for group_id, value in sorted(set(rows)):
        literals[group_id].append(f"CAST(string(X'{value}') AS {key_type})")

    def build_in_filter(values: list[str]) -> Column:
        chunks = [
            values[start : start + _KEYS_PER_LIST]
            for start in range(0, len(values), _KEYS_PER_LIST)
        ]
        row_filter, *page_filters = (
            expr(f"`{key}` IN ({', '.join(in_list)})") for in_list in (values, *chunks)
        )
        return row_filter & any_of(page_filters)

    return {group_id: build_in_filter(values) for group_id, values in literals.items()}


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, without moving a whole group to one task as a window would."""
    aggregated = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return lookup_join(rows, aggregated, keys)


def with_match_flag(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in `other_df`, combining a semi join and an anti join in one pass."""
    distinct_keys = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, distinct_keys, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )
