"""Global sort into Parquet files that preserve the order when read by file name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnull,
    lag,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from sitemill.operators.joins import lookup_join

_BLOCK_ROWS = 100_000
# Spark pads part numbers to five digits, so more files would not sort correctly by name.
_MAX_FILES = 100_000


def write_sorted(
    df: DataFrame, order_by: Sequence[Column], path: str, num_files: int
) -> None:
    """Write `df` ascending by `order_by`, which should end with a unique key so frequent values can span files."""
    df.repartitionByRange(min(num_files, _MAX_FILES), *order_by).sortWithinPartitions(
        *order_by
    ).write.parquet(path)


def with_sort_position(parquet_df: DataFrame) -> DataFrame:
    """Add a 1-based `sort_position` across Parquet files, in file name order.

    A row's position is its index within its file plus the row count of all preceding files. The
    window processes only one row per file.
    """
    df = _with_file_position(parquet_df)
    preceding_files = (
        Window.partitionBy("_folder")
        .orderBy("_file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = df.groupBy("_folder", "_file").count()
    offsets = offsets.select(
        "_file", zeroifnull(F.sum("count").over(preceding_files)).alias("_offset")
    )
    position = col("_offset") + col("_index") + 1
    return lookup_join(df, offsets, "_file").select(
        *parquet_df.columns, position.alias("sort_position")
    )


def check_order(parquet_df: DataFrame, order_by: Sequence[Column]) -> None:
    """Raise `ValueError` unless rows are sorted ascending by `order_by` within and across Parquet files."""
    df = _with_file_position(parquet_df).withColumns(
        {"_key": struct(*order_by), "_block": floor(col("_index") / _BLOCK_ROWS)}
    )
    key_ranges = df.withColumns(
        {"low": col("_key"), "high": col("_key"), "faults": lit(0)}
    )
    levels = ["_folder", "_file", "_block", "_index"]
    # Compare rows within each block, then blocks within each file, then files within the directory.
    for depth in (3, 2, 1):
        prev_high = lag("high").over(
            Window.partitionBy(*levels[:depth]).orderBy(levels[depth])
        )
        key_ranges = (
            key_ranges.withColumn("is_fault", prev_high > col("low"))
            .groupBy(*levels[:depth])
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                (F.sum("faults") + count_if("is_fault")).alias("faults"),
            )
        )
    if num_violations := key_ranges.agg(F.sum("faults")).first()[0]:
        raise ValueError(f"the files are out of order in {num_violations} places")


def check_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Raise `ValueError` unless both DataFrames have the same row count and checksum (sum of row hashes)."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(
        *expected.columns, *(isnull(column) for column in expected.columns)
    )
    signed_dfs = [
        df.select(
            lit(sign).alias("rows"),
            (row_hash.cast("decimal(20,0)") * sign).alias("digest"),
        )
        for df, sign in ((actual, 1), (expected, -1))
    ]
    count_diff, checksum_diff = (
        signed_dfs[0].union(signed_dfs[1]).agg(F.sum("rows"), F.sum("digest")).first()
    )
    if count_diff or checksum_diff:
        raise ValueError(
            f"rows were lost, added or changed; their number differs by {count_diff}"
        )


def _with_file_position(parquet_df: DataFrame) -> DataFrame:
    return parquet_df.selectExpr(
        "*",
        "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name)) AS _folder",
        "_metadata.file_name AS _file",
        "_metadata.row_index AS _index",
    )
