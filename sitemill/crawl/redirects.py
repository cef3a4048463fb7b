"""Redirect chain resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from sitemill.crawl.snapshot import get_latest_fetches
from sitemill.operators.chains import resolve_chains
from sitemill.operators.joins import lookup_join
from sitemill.sources.tables import read_table


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve each redirect to its final URL and outcome: 'fetched', 'unfetched' or 'loop' (no final URL)."""
    latest = get_latest_fetches(fetches)
    redirects = latest.filter(
        col("http_status").between(300, 399) & col("redirect_to").isNotNull()
    )
    chains = resolve_chains(
        redirects.selectExpr("url AS node", "redirect_to AS successor")
    )
    statuses = latest.select(col("url").alias("end"), "fetch_id", "http_status")
    outcome = (
        when(isnull("end"), "loop")
        .when(isnull("fetch_id"), "unfetched")
        .otherwise("fetched")
    )
    return lookup_join(chains, statuses, "end", "left").select(
        col("node").alias("url"),
        outcome.alias("outcome"),
        col("end").alias("final_url"),
        col("http_status").alias("final_status"),
        col("hops").cast("int"),
    )


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every redirect chain in the crawl to its final URL and detect loops."""
    return resolve_redirects(read_table(spark, data_dir, "crawl_fetches"))
