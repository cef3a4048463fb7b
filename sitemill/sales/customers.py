"""Reports on customer geography, orders and revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from sitemill.functions.numbers import finite_or_null
from sitemill.functions.times import within
from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import top_per_group
from sitemill.sales.lines import net_price
from sitemill.sources.tables import read_table, read_tables


def with_nation_and_region(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Add nation and region names to each customer, or null if there is no match."""
    geography = nations.join(regions, col("n_regionkey") == col("r_regionkey"), "left")
    enriched = lookup_join(
        customers,
        geography.withColumnRenamed("n_nationkey", "c_nationkey"),
        "c_nationkey",
        "left",
    )
    return enriched.select("c_custkey", "c_name", "c_mktsegment", "n_name", "r_name")


def top_orders_by_price(orders: DataFrame, k: int = 3) -> DataFrame:
    """Return each customer's top `k` orders by finite price, breaking ties by lowest order key."""
    valid_orders = orders.filter(
        col("o_custkey").isNotNull() & finite_or_null("o_totalprice").isNotNull()
    )
    top_orders = top_per_group(
        valid_orders, ["o_custkey"], [desc("o_totalprice"), "o_orderkey"], k
    )
    return top_orders.select("o_custkey", "place", "o_orderkey", "o_totalprice")


def compare_years(orders: DataFrame, first_year: int, second_year: int) -> DataFrame:
    """Compute the union, intersection and difference of two years' customers in one scan and one shuffle."""
    in_first, in_second = (
        within("o_orderdate", date(year, 1, 1), date(year + 1, 1, 1))
        for year in (first_year, second_year)
    )
    customers = (
        orders.filter(col("o_custkey").isNotNull() & (in_first | in_second))
        .groupBy("o_custkey")
        .agg(bool_or(in_first).alias("in_first"), bool_or(in_second).alias("in_second"))
    )
    set_names = array(
        lit("union"),
        when(col("in_first") & col("in_second"), "intersection"),
        when(~col("in_second"), "difference"),
    )
    return customers.select(explode(set_names).alias("set_name"), "o_custkey").dropna(
        subset="set_name"
    )


def revenue_by_nation(
    lines: DataFrame, orders: DataFrame, customer_locations: DataFrame
) -> DataFrame:
    """Aggregate net revenue by nation and year, with its regional share and the prior year's revenue.

    Line items are pre-aggregated per order before any join. This shrinks the largest table early,
    removes skew from very large orders and turns the distinct order count into a plain count.
    """
    order_revenue = (
        lines.groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(F.sum(net_price()).alias("revenue"))
        .filter(col("revenue").isNotNull())
    )
    dated_orders = orders.filter(col("o_orderdate").isNotNull()).withColumnRenamed(
        "o_custkey", "c_custkey"
    )
    customers_with_region = customer_locations.filter(col("r_name").isNotNull())
    nation_revenue = (
        lookup_join(
            dated_orders.join(order_revenue, "o_orderkey"),
            customers_with_region,
            "c_custkey",
            "left",
        )
        .groupBy("r_name", "n_name", F.year("o_orderdate").alias("order_year"))
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("order_count"))
    )
    region_window = Window.partitionBy("r_name", "order_year")
    prior_year_window = (
        Window.partitionBy("r_name", "n_name")
        .orderBy("order_year")
        .rangeBetween(-1, -1)
    )
    return nation_revenue.withColumns(
        {
            "region_share": try_divide("revenue", F.sum("revenue").over(region_window)),
            "previous_revenue": F.sum("revenue").over(prior_year_window),
        }
    )


def customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add nation and region names to every customer."""
    return with_nation_and_region(
        *read_tables(spark, data_dir, "customer", "nation", "region")
    )


def top_orders_per_customer(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """List each customer's highest-priced orders."""
    return top_orders_by_price(read_table(spark, data_dir, "orders"), k)


def customer_year_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 1995,
    second_year: int = 1996
) -> DataFrame:
    """List the customers who ordered in either year, in both years, or only in the first."""
    return compare_years(read_table(spark, data_dir, "orders"), first_year, second_year)


def regional_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue by customer nation and year, with each nation's share of its region."""
    lines, orders = read_tables(spark, data_dir, "lineitem", "orders")
    return revenue_by_nation(lines, orders, customer_geography(spark, data_dir))
