"""Incremental refresh of the stored daily traffic report."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct, count_if, to_date

from sitemill.functions.numbers import sum_or_zero
from sitemill.functions.times import within, within_any
from sitemill.functions.web import is_server_error
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.batches import iter_pending_batches
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Batch, Layout, StoredTable
from sitemill.sources.tables import read_table

_DAY = timedelta(days=1)


def summarize_days(requests: DataFrame) -> DataFrame:
    day = to_date("ts").alias("request_day")
    metric_cols = ["visitor_id", "http_status", "bytes_sent", "latency_ms"]
    return (
        deduplicate_records(requests, "request_id", day, "site_id", *metric_cols)
        .groupBy("request_day", "site_id")
        .agg(
            count("*").alias("requests"),
            count_distinct("visitor_id").alias("visitors"),
            count_if(is_server_error()).alias("server_errors"),
            sum_or_zero("bytes_sent").alias("bytes_total"),
            avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def restate_days(
    report: StoredTable, requests: DataFrame, is_new: Column, batch: Batch | None
) -> None:
    """Recompute and overwrite the daily partitions affected by new requests.

    Distinct visitor counts aren't additive, so each affected day is recomputed from all its requests.
    Batches may therefore overlap and arrive in any order.
    """
    affected_days = [
        day
        for (day,) in requests.filter(is_new).select(to_date("ts")).distinct().collect()
    ]
    affected_requests = requests.filter(
        within_any("ts", ((day, day + _DAY) for day in affected_days))
    )
    report.overwrite(
        summarize_days(affected_requests),
        {day.isoformat() for day in affected_days},
        batch,
    )


def daily_traffic_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    runs: int = 3,
    force: bool = False,
) -> DataFrame:
    """Incrementally refresh the daily report, recomputing only the days affected by newly logged requests.

    `first_day` and `last_day` bound the `logged_at` dates to process (all by default). The range is
    processed in `runs` batches. A processed date is skipped unless its records change or `force` is set.
    """
    requests = read_table(spark, data_dir, "edge_requests")
    report = StoredTable(
        spark, resolve_output_folder(spark, output), Layout(partition_by="request_day")
    )
    report.create(summarize_days(requests))
    requests_in_range = requests.filter(
        within(
            "logged_at",
            first_day or date.min,
            last_day + _DAY if last_day else date.max,
        )
    )
    for batch, is_new in iter_pending_batches(
        requests_in_range, "request_id", "logged_at", None if force else report, runs
    ):
        restate_days(report, requests, is_new, None if force else batch)
    return report.read()
