"""Request archive, partitioned by request date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date

from sitemill.functions.numbers import sum_or_zero
from sitemill.plans.batches import DAY_MINUTES, iter_pending_batches
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.logs import append_new
from sitemill.sources.store import Batch, Layout, StoredTable
from sitemill.sources.tables import read_table


def open_archive(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, Layout(partition_by="request_day", sort_by=["site_id", "ts"])
    )


def archive_requests(archive: StoredTable, requests: DataFrame, batch: Batch) -> None:
    """Append requests not yet archived. Late arrivals go to their date partition without rewriting existing data."""
    append_new(archive, requests, "request_id", "ts", batch)


def describe_archive(archived_requests: DataFrame) -> DataFrame:
    return archived_requests.groupBy("request_day", "site_id").agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        sum_or_zero("bytes_sent").alias("bytes_total"),
        count_if(to_date("logged_at") > col("request_day")).alias("late_count"),
    )


def request_archive_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    span_minutes: int = DAY_MINUTES,
) -> DataFrame:
    """Load deduplicated requests into a date-partitioned archive and return a summary by day and site."""
    requests = read_table(spark, data_dir, "edge_requests")
    archive = open_archive(spark, resolve_output_folder(spark, output))
    archive.create(requests.withColumn("request_day", to_date("ts")))
    for batch, batch_filter in iter_pending_batches(
        requests, "request_id", "logged_at", archive, batches, span_minutes
    ):
        archive_requests(archive, requests.filter(batch_filter), batch)
    return describe_archive(archive.compact().read())
