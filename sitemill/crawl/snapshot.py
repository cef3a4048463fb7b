"""Snapshot of the current state of each crawled URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, sha2

from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import latest_per_key
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table

FETCH_ORDER = ["fetched_at", "fetch_id"]


def is_successful_fetch() -> Column:
    return (col("http_status") == 200) & col("html").isNotNull()


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, whether or not it succeeded."""
    return latest_per_key(fetches, ["url"], FETCH_ORDER)


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return `url` and `html` for URLs whose latest fetch succeeded."""
    return (
        get_latest_fetches(fetches).filter(is_successful_fetch()).select("url", "html")
    )


def build_page_history(fetches: DataFrame) -> DataFrame:
    """Return successful fetches with a `has_changed` flag, which is null for the first one per URL.

    Pages are compared by their SHA-256 digests, so no HTML is shuffled.
    """
    digests = fetches.filter(is_successful_fetch()).select(
        "url", *FETCH_ORDER, sha2("html", 256).alias("digest")
    )
    lagged = with_lags_and_running_totals(
        digests, ["url"], FETCH_ORDER, previous={"before": "digest"}
    )
    return lagged.select(
        "url", *FETCH_ORDER, (col("digest") != col("before")).alias("has_changed")
    )


def take_snapshot(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL, with its fetch count and content change count."""
    attempts = fetches.groupBy("url").agg(count("*").alias("fetch_count"))
    changes = (
        build_page_history(fetches)
        .groupBy("url")
        .agg(count_if("has_changed").alias("change_count"))
    )
    counts = attempts.join(changes, "url", "left").fillna(0)
    return get_latest_fetches(fetches).join(counts, "url")


def crawl_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest crawl record per URL in a snapshot table, overwriting it on each run."""
    fetches = read_table(spark, data_dir, "crawl_fetches")
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        Layout.keyed("url", estimate_bucket_count(fetches)),
    )
    return table.overwrite(take_snapshot(fetches)).read()
