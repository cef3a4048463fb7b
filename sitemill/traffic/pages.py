"""Page hit counts, top pages and page-to-page transitions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from sitemill.functions.times import minutes, period_start
from sitemill.functions.web import page_path
from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import deduplicate_records
from sitemill.sources.tables import read_table, read_tables


def is_served() -> Column:
    """Return a predicate for GET requests with a URI and status 200 or 304 (browser cache hit)."""
    return (
        (col("http_method") == "GET")
        & col("http_status").isin(200, 304)
        & col("uri").isNotNull()
    )


def page_views(requests: DataFrame) -> DataFrame:
    """Return deduplicated page views served to known visitors, excluding static files."""
    identified = requests.filter(
        col("visitor_id").isNotNull() & col("site_id").isNotNull()
    )
    views = identified.filter(is_served() & ~col("uri").startswith("/static/"))
    return deduplicate_records(
        views,
        "request_id",
        "visitor_id",
        "site_id",
        "ts",
        page_path("uri").alias("page"),
    )


def count_hourly_hits(requests: DataFrame) -> DataFrame:
    return (
        deduplicate_records(
            requests, "request_id", "site_id", page_path("uri").alias("page"), "ts"
        )
        .groupBy("site_id", "page", period_start("ts", 60).alias("hour_start"))
        .agg(count("*").alias("hits"))
    )


def most_visited_pages(
    requests: DataFrame, sites: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top `k` pages by distinct visitors. Only those `k` rows are ranked and joined."""
    sort_order = [desc("visitors"), desc("hits"), "site_id", "page"]
    served = requests.filter(is_served())
    top_k = (
        deduplicate_records(
            served,
            "request_id",
            "site_id",
            page_path("uri").alias("page"),
            "visitor_id",
        )
        .groupBy("site_id", "page")
        .agg(count_distinct("visitor_id").alias("visitors"), count("*").alias("hits"))
        .orderBy(*sort_order)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
    )
    with_sites = lookup_join(top_k, sites, "site_id", "left")
    return with_sites.select("place", "site_id", "host", "page", "visitors", "hits")


def count_page_transitions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Count transitions between a visitor's consecutive page views on a site, at most `gap_minutes` apart."""
    views = with_lags_and_running_totals(
        page_views(requests).withColumnRenamed("page", "to_page"),
        ["visitor_id", "site_id"],
        ["ts", "request_id"],
        previous={"from_page": "to_page", "left_at": "ts"},
    )
    transitions = (
        views.filter(col("ts") <= col("left_at") + minutes(gap_minutes))
        .groupBy("site_id", "from_page", "to_page")
        .agg(count("*").alias("moves"))
    )
    with_totals = with_group_totals(
        transitions, ["site_id", "from_page"], departures=F.sum("moves")
    )
    probability = (col("moves") / col("departures")).alias("probability")
    return with_totals.select(*transitions.columns, probability)


def hourly_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per site, page and hour."""
    return count_hourly_hits(read_table(spark, data_dir, "edge_requests"))


def top_pages(spark: SparkSession, data_dir: str, *, k: int = 100) -> DataFrame:
    """List the pages with the most visitors across all sites."""
    return most_visited_pages(
        *read_tables(spark, data_dir, "edge_requests", "sites"), k
    )


def page_transitions(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Compute page-to-page transition counts and probabilities for each site."""
    return count_page_transitions(
        read_table(spark, data_dir, "edge_requests"), gap_minutes
    )
