"""Extracts and summaries of order line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan

from sitemill.functions.numbers import finite_or_null
from sitemill.sources.tables import read_table


def net_price() -> Column:
    """Return a line item's discounted price, or null if the price or discount is null or non-finite."""
    return finite_or_null("l_extendedprice") * (1 - finite_or_null("l_discount"))


def select_large_lines(lines: DataFrame, min_quantity: float = 45.0) -> DataFrame:
    """Select line items with at least `min_quantity`, excluding NaN, which Spark orders above all numbers."""
    large_lines = lines.filter(
        (col("l_quantity") >= min_quantity) & ~isnan("l_quantity")
    )
    return large_lines.select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_quantity",
        net_price().alias("net_price"),
    )


def summarize_lines(lines: DataFrame) -> DataFrame:
    price = finite_or_null("l_extendedprice")
    return lines.groupBy("l_returnflag", "l_linestatus").agg(
        count("*").alias("line_count"),
        F.sum(finite_or_null("l_quantity")).alias("quantity_sum"),
        F.sum(price).alias("price_sum"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        avg(price).alias("price_mean"),
    )


def large_quantity_lines(
    spark: SparkSession, data_dir: str, *, min_quantity: float = 45.0
) -> DataFrame:
    """Extract line items with large quantities, along with their net price."""
    return select_large_lines(read_table(spark, data_dir, "lineitem"), min_quantity)


def line_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line item quantities and prices by return flag and line status."""
    return summarize_lines(read_table(spark, data_dir, "lineitem"))
