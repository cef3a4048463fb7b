"""Sorting, aggregating and joining orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, grouping_id, lit

from sitemill.functions.numbers import finite_or_null
from sitemill.operators.joins import lookup_join, with_match_flag
from sitemill.operators.sorting import (
    check_order,
    check_same_rows,
    with_sort_position,
    write_sorted,
)
from sitemill.plans.sizing import estimate_task_count
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.files import Location
from sitemill.sources.formats import read_files
from sitemill.sources.tables import read_table, read_tables

_LINE_COLUMNS = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"]


def subtotal_orders(orders: DataFrame) -> DataFrame:
    """Roll up orders by status and priority (`total_level` 0), by status (1) and overall (2)."""
    group_columns = ["o_orderstatus", "o_orderpriority"]
    # Pre-aggregate to the finest grain, because the rollup triples its input rows.
    aggregated = orders.groupBy(*group_columns).agg(
        count("*").alias("order_count"),
        F.sum(finite_or_null("o_totalprice")).alias("price_sum"),
    )
    totals = aggregated.rollup(*group_columns).agg(
        bit_count(grouping_id()).alias("total_level"),
        F.sum("order_count").alias("order_count"),
        F.sum("price_sum").alias("price_sum"),
    )
    return totals.select("total_level", *group_columns, "order_count", "price_sum")


def flatten_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join orders to line items. An order without any gets one row with `has_line` false.

    Spark can't split skewed partitions on the nullable side of an outer join, so one huge order would
    stall a task. This unions an inner join, which can be split, with an anti join on distinct keys.
    """
    orders = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    lines = lines.select(col("l_orderkey").alias("o_orderkey"), *_LINE_COLUMNS)
    matched = lookup_join(lines, orders, "o_orderkey").withColumn("has_line", lit(True))
    unmatched = orders.join(
        lines.select("o_orderkey").distinct(), "o_orderkey", "left_anti"
    )
    combined = matched.unionByName(
        unmatched.withColumn("has_line", lit(False)), allowMissingColumns=True
    )
    return combined.select(*orders.columns, "has_line", *_LINE_COLUMNS)


def flag_orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return with_match_flag(
        orders.select("o_orderkey", "o_custkey", "o_orderstatus"),
        lines.withColumnRenamed("l_orderkey", "o_orderkey"),
        ["o_orderkey"],
        "has_lines",
    )


def orders_total_sort(
    spark: SparkSession, data_dir: str, output: str | None = None, *, min_files: int = 4
) -> DataFrame:
    """Write orders globally sorted by price, in file name order, and validate the output.

    NaN prices sort after all numbers and null prices come last. The output is published only after
    its sort order and contents have been validated.
    """
    output = resolve_output_folder(spark, output)
    orders = read_table(spark, data_dir, "orders")
    price = col("o_totalprice")
    sort_keys = [coalesce(price, lit(float("nan"))), price.isNull(), col("o_orderkey")]
    with Location(spark, output).published() as staging:
        write_sorted(
            orders, sort_keys, staging, max(min_files, estimate_task_count(orders))
        )
        staged_orders = read_files(spark, staging, "parquet", orders.schema)
        check_order(staged_orders, sort_keys)
        check_same_rows(orders, staged_orders)
    ranked_orders = with_sort_position(
        read_files(spark, output, "parquet", orders.schema)
    )
    return ranked_orders.select(
        "o_orderkey", "o_custkey", "o_totalprice", "sort_position"
    )


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count and value by status and priority, with subtotals and a grand total."""
    return subtotal_orders(read_table(spark, data_dir, "orders"))


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize orders and line items into one table, keeping orders that have no line items."""
    return flatten_orders(*read_tables(spark, data_dir, "orders", "lineitem"))


def orders_by_line_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write orders partitioned by whether they have line items."""
    output = resolve_output_folder(spark, output)
    flagged = flag_orders_with_lines(
        *read_tables(spark, data_dir, "orders", "lineitem")
    )
    with Location(spark, output).published() as staging:
        flagged.write.parquet(staging, partitionBy="has_lines")
    return read_files(spark, output, "parquet", flagged.schema)
