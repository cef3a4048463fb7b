"""Recrawl prioritization based on estimated page staleness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, log

from sitemill.crawl.snapshot import build_page_history
from sitemill.functions.times import seconds_between
from sitemill.sources.tables import read_table

_SECONDS_PER_DAY = 86_400.0


def estimate_staleness(fetches: DataFrame) -> DataFrame:
    """Estimate change rate and staleness probability for pages with at least two distinct fetch times.

    A fetch shows whether a page changed, but not how many times. The Cho and Garcia-Molina (2003)
    estimator corrects for this bias. The probability is computed as of the crawl's latest fetch.
    """
    pages = (
        build_page_history(fetches)
        .groupBy("url")
        .agg(
            count("has_changed").alias("revisits"),
            count_if("has_changed").alias("changes"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .filter(col("first_seen") < col("last_seen"))
        .withColumn("now", fetches.agg(F.max("fetched_at")).scalar())
    )
    per_revisit = log(
        (col("revisits") + 0.5) / (col("revisits") - col("changes") + 0.5)
    )
    rate = (
        per_revisit
        * col("revisits")
        / (seconds_between("first_seen", "last_seen") / _SECONDS_PER_DAY)
    )
    p_stale = 1 - exp(-rate * seconds_between("last_seen", "now") / _SECONDS_PER_DAY)
    return pages.select(
        "url",
        "revisits",
        "changes",
        "last_seen",
        rate.alias("changes_per_day"),
        p_stale.alias("stale_chance"),
    )


def recrawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each page's change rate and the probability that its stored copy is stale."""
    return estimate_staleness(read_table(spark, data_dir, "crawl_fetches"))
