"""Advertising revenue per page view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, to_date, zeroifnull

from sitemill.ingest.revenue import (
    build_ledger_entries,
    parse_revenue_lines,
    settle_entries,
)
from sitemill.sources.tables import read_tables
from sitemill.traffic.pages import page_views


def earnings_per_view(
    entries: DataFrame, requests: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join daily page views and ledger revenue per host, keeping days that have only one of the two."""
    daily_revenue = entries.groupBy("host", col("earned_on").alias("day")).agg(
        F.sum("amount").alias("revenue")
    )
    daily_views = (
        page_views(requests)
        .groupBy("site_id", to_date("ts").alias("day"))
        .count()
        .join(sites, "site_id")
        .groupBy(lower("host").alias("host"), "day")
        .agg(F.sum("count").alias("views"))
    )
    return daily_views.join(daily_revenue, ["host", "day"], "full").select(
        "host",
        "day",
        zeroifnull("views").alias("views"),
        zeroifnull("revenue").alias("revenue"),
        (zeroifnull("revenue") * 1000.0 / col("views")).alias("per_thousand_views"),
    )


def site_revenue_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute restated advertising revenue per thousand page views (RPM) by host and day."""
    lines, requests, sites = read_tables(
        spark, data_dir, "revenue_lines", "edge_requests", "sites"
    )
    entries = settle_entries(build_ledger_entries(parse_revenue_lines(lines)))
    return earnings_per_view(entries, requests, sites)
