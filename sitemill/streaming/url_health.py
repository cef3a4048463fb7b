"""Track the fetch health of each crawled URL."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct, when

from sitemill.crawl.snapshot import FETCH_ORDER
from sitemill.operators.joins import with_group_totals
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table
from sitemill.streaming.runner import read_arrivals, read_result, run_stream

_HEALTH_SCHEMA = (
    "url string, last_fetched_at timestamp_ntz, last_status int, last_success_at timestamp_ntz, "
    "failure_streak bigint"
)


def filter_since_last_success(fetches: DataFrame) -> DataFrame:
    """Keep each URL's last successful fetch and any later failures; earlier fetches are no longer needed.

    Failures are kept as rows rather than as a count because a late-arriving success may
    fall between any two of them.
    """
    sort_key = struct(*FETCH_ORDER)
    with_last_success = with_group_totals(
        fetches, ["url"], success=F.max(when(_has_succeeded(), sort_key))
    )
    return (
        with_last_success.filter(isnull("success") | (sort_key >= col("success")))
        .drop("success")
        .distinct()
    )


def summarize_health(recent_fetches: DataFrame) -> DataFrame:
    """Aggregate the output of `filter_since_last_success` into one row per URL."""
    return recent_fetches.groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
        F.max(when(_has_succeeded(), col("fetched_at"))).alias("last_success_at"),
        (count("*") - count_if(_has_succeeded())).alias("failure_streak"),
    )


def _has_succeeded() -> Column:
    return col("http_status").between(200, 399)


def update_health(
    fetches: DataFrame, output: str, batch: int, buckets: int = 8
) -> None:
    """Upsert `health` and then `recent_fetches` for the URLs in a batch.

    State is read once, for those URLs only. It is written last, so a replayed batch sees the same state.
    """
    spark = fetches.sparkSession
    layout = Layout.keyed("url", buckets)
    state_table = StoredTable(spark, f"{output}/recent_fetches", layout)
    if state_table.holds(batch):
        return
    with working_tables():
        if state_table.partitions:
            urls = fetches.select("url").distinct()
            fetches = materialize(
                fetches.unionByName(
                    state_table.read(state_table.partitions_of(urls), among=urls)
                )
            )
        new_state = materialize(filter_since_last_success(fetches))
        StoredTable(spark, f"{output}/health", layout).merge(
            summarize_health(new_state), ["url"], batch=batch
        )
        state_table.merge(new_state, ["url"], batch=batch)


def stream_crawl_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update each URL's health from a stream of fetches to identify repeatedly failing URLs."""
    output = resolve_output_folder(spark, output)
    buckets = estimate_bucket_count(read_table(spark, data_dir, "crawl_fetches"))
    fetches = read_arrivals(spark, data_dir, "crawl_fetches", files_per_batch)
    fetch_statuses = fetches.select("url", *FETCH_ORDER, "http_status")
    run_stream(fetch_statuses, output, partial(update_health, buckets=buckets), follow)
    return read_result(spark, f"{output}/health", _HEALTH_SCHEMA)
