"""Request counts per site in ten-minute tumbling windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sitemill.functions.numbers import sum_or_zero
from sitemill.functions.times import minutes, period_start
from sitemill.functions.web import is_server_error
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import StoredTable
from sitemill.streaming.days import BY_DAY, append_first_seen_records
from sitemill.streaming.runner import read_arrivals, read_result, run_stream

_WINDOW_MINUTES = 10
_LATE_MINUTES = 60
_WINDOW_KEYS = ["day", "site_id", "window_start"]
_WINDOWS_SCHEMA = (
    "site_id bigint, window_start timestamp_ntz, requests bigint, server_errors bigint, "
    "bytes_total bigint, late_requests bigint"
)


def update_windows(requests: DataFrame, output: str, batch: int) -> None:
    """Aggregate a batch's new requests into `windows`, and store full late records in `late_requests`."""
    is_late = col("logged_at") > col("ts") + minutes(_LATE_MINUTES)
    on_time = requests.filter(~is_late).select(
        "request_id", "site_id", "ts", "http_status", "bytes_sent"
    )
    new_on_time = append_first_seen_records(
        on_time, f"{output}/counted_requests", "request_id", "ts", batch
    )
    new_late = append_first_seen_records(
        requests.filter(is_late), f"{output}/late_requests", "request_id", "ts", batch
    )

    window_cols = [
        "day",
        "site_id",
        period_start("ts", _WINDOW_MINUTES).alias("window_start"),
    ]
    on_time_counts = new_on_time.select(
        *window_cols,
        lit(1).alias("requests"),
        is_server_error().cast("int").alias("server_errors"),
        col("bytes_sent").alias("bytes_total"),
    )
    late_counts = new_late.select(*window_cols, lit(1).alias("late_requests"))
    increments = _sum_window_counts(
        on_time_counts.unionByName(late_counts, allowMissingColumns=True)
    )
    windows_table = StoredTable(requests.sparkSession, f"{output}/windows", BY_DAY)
    windows_table.merge(increments, _WINDOW_KEYS, _sum_window_counts, batch)


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    metric_cols = (column for column in counts.columns if column not in _WINDOW_KEYS)
    return counts.groupBy(*_WINDOW_KEYS).agg(
        *(sum_or_zero(column).alias(column) for column in metric_cols)
    )


def stream_site_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Count each site's requests and errors in ten-minute windows, handling duplicate and late records.

    A request logged more than an hour after its event time is counted only in `late_requests`.
    """
    output = resolve_output_folder(spark, output)
    requests = read_arrivals(spark, data_dir, "edge_requests", files_per_batch)
    run_stream(requests, output, update_windows, follow)
    return read_result(spark, f"{output}/windows", _WINDOWS_SCHEMA)
