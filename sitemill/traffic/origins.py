"""Traffic breakdowns by referrer and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from sitemill.functions.numbers import sum_or_zero
from sitemill.functions.web import bare_host, ipv4_number, referrer_host
from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.operators.ranges import join_narrowest_range
from sitemill.operators.ranking import deduplicate_records
from sitemill.sources.tables import read_tables

# The widest IP block spans 65,536 bins of this grid, and each bin holds at most 65,536 segments.
_IPV4_GRID = range(0, 2**32, 2**16)


def classify_referrers(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Count each site's requests by source type: direct, internal, external (per host) or other."""
    is_direct = coalesce("referrer", lit("")) == ""
    host = referrer_host("referrer")
    deduplicated = deduplicate_records(
        requests,
        "request_id",
        "site_id",
        is_direct.alias("is_direct"),
        host.alias("from_host"),
    )
    site_hosts = sites.select("site_id", bare_host("host").alias("own_host"))
    source_kind = (
        when(col("is_direct"), "direct")
        .when(col("from_host").isNull(), "other")
        .when(col("from_host") == col("own_host"), "internal")
        .otherwise("external")
    )
    source_counts = (
        lookup_join(deduplicated, site_hosts, "site_id", "left")
        .withColumn("source_kind", source_kind)
        .withColumn(
            "source_host", when(col("source_kind") == "external", col("from_host"))
        )
        .groupBy("site_id", "source_kind", "source_host")
        .agg(count("*").alias("requests"))
    )
    share = (col("requests") / col("site_total")).alias("site_share")
    with_totals = with_group_totals(
        source_counts, ["site_id"], site_total=F.sum("requests")
    )
    return with_totals.select(*source_counts.columns, share)


def count_by_country(
    requests: DataFrame, ip_blocks: DataFrame, sites: DataFrame
) -> DataFrame:
    """Aggregate requests, visitors and bytes by country (narrowest matching IP block) and site category."""
    address = ipv4_number("client_ip").alias("address")
    deduplicated = deduplicate_records(
        requests, "request_id", address, "site_id", "visitor_id", "bytes_sent"
    )
    geolocated = join_narrowest_range(
        deduplicated,
        "address",
        ip_blocks,
        ("first_addr", "last_addr"),
        "block_id",
        _IPV4_GRID,
    )
    return (
        lookup_join(geolocated, sites, "site_id", "left")
        .groupBy("country", "category")
        .agg(
            count("*").alias("requests"),
            count_distinct("visitor_id").alias("visitors"),
            sum_or_zero("bytes_sent").alias("bytes_total"),
        )
    )


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's traffic by referrer source."""
    return classify_referrers(*read_tables(spark, data_dir, "edge_requests", "sites"))


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate requests by IP address and report traffic by country and site category."""
    return count_by_country(
        *read_tables(spark, data_dir, "edge_requests", "ip_blocks", "sites")
    )
