"""Skew-resistant lags and running totals per key.

A window partitioned only by key would sort all rows of a hot key in one task. Instead, split points
sampled by hash divide each key's ordered rows into slices. The window runs within each slice, and a
small table with one row per slice carries values across slice boundaries. Split points are rows
rather than fixed times, so a burst of rows with the same timestamp is split like any other range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lag,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sitemill.operators.joins import lookup_join
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import broadcast_if_small
from sitemill.plans.workspace import Checkpoint

SLICE_ROWS_SETTING = "spark.sitemill.sliceRows"
_DEFAULT_SLICE_ROWS = 100_000
_MAX_SPLIT_POINTS = 200_000


def with_lags_and_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag and running total columns for each key.

    `previous` maps output columns to the source columns to lag by one row; they are null in a
    key's first row. `totals` maps output columns to expressions summed up to and including the
    current row, treating null as 0. The `order_by` columns sort ascending and must have no ties
    within a key. Rows with a null key are handled correctly but are not split into slices.
    """
    previous, totals = previous or {}, totals or {}
    slice_keys = [*keys, "_slice"]
    rows_per_slice = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
    )
    sliced = with_slices(df, keys, order_by, rows_per_slice)

    slice_groups = sliced.filter("_is_cut").groupBy(*slice_keys)
    slice_summaries = slice_groups.agg(
        *(
            max_by(source, struct(*order_by)).alias(name)
            for name, source in previous.items()
        ),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *(lag(name).over(key_window).alias(name) for name in previous),
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
    )
    carryover_df = slice_summaries.select(*slice_keys, carryover.alias("_carried"))

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {}
    for name, source in previous.items():
        boundary_lag = when(
            row_number().over(slice_window) == 1, col(f"_carried.{name}")
        )
        new_cols[name] = boundary_lag.otherwise(lag(source).over(slice_window))
    for name, value in totals.items():
        new_cols[name] = zeroifnull(f"_carried.{name}") + zeroifnull(
            F.sum(value).over(running_window)
        )
    return (
        sliced.join(carryover_df, slice_keys, "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Add a `_slice` index that increments about every `rows_per_slice` rows in each key's sort order.

    `_is_cut` indicates whether the key has any split points. Split points are capped at 200,000;
    inputs that would need more get larger slices instead.
    """
    df = df.withColumn("_position", struct(*order_by))
    row_hash = xxhash64(*keys, *order_by)
    checkpoint = Checkpoint()
    split_points = checkpoint.save(
        df.dropna(subset=list(keys))
        .filter(row_hash % rows_per_slice == 0)
        .select(row_hash.alias("_ticket"), *keys, "_position")
        .orderBy("_ticket")
        .limit(_MAX_SPLIT_POINTS)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts")),
        most=zeroifnull(F.max(size("_cuts"))),
    )
    max_splits_per_key = checkpoint.metrics["most"]
    # With no split points, limit(0) lets the optimizer simplify the whole plan to a plain window.
    split_points = (
        broadcast_if_small(split_points)
        if max_splits_per_key
        else split_points.limit(0)
    )
    position = col("_position").cast(split_points.schema["_cuts"].dataType.elementType)
    df = lookup_join(df, split_points, keys, "left").withColumns(
        {"_position": position, "_passed": lit(0)}
    )
    # Binary search for the number of split points at or before the row's position.
    for step in (2**bit for bit in reversed(range(max_splits_per_key.bit_length()))):
        reached_split = f"get(_cuts, _passed + {step - 1}) <= _position"
        df = df.withColumn("_passed", expr(f"_passed + IF({reached_split}, {step}, 0)"))
    df = df.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts", "_position")
    return with_computed(df, "_slice", col("_passed")).drop("_passed")
