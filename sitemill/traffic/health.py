"""Service health checks: edge-to-origin log reconciliation and error spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from sitemill.functions.web import is_server_error, trailing_trace_code
from sitemill.operators.ranking import deduplicate_records
from sitemill.sources.tables import read_table, read_tables


def reconcile_traces(requests: DataFrame, origin_lines: DataFrame) -> DataFrame:
    """Return the trace codes that don't occur exactly once in each log.

    The logs are unioned and aggregated rather than joined, which avoids a many-to-many row explosion
    when a code is frequent in both.
    """
    edge = requests.select("trace_code", "request_id", "ts")
    trace_code = trailing_trace_code("raw_line").alias("trace_code")
    origin = origin_lines.select(trace_code, "line_id", "received_at")
    trace_counts = (
        edge.unionByName(origin, allowMissingColumns=True)
        .filter(col("trace_code").isNotNull())
        .distinct()
        .groupBy("trace_code")
        .agg(
            count("request_id").alias("edge_count"),
            count("line_id").alias("origin_count"),
            F.min("ts").alias("edge_ts"),
            F.min("received_at").alias("origin_received_at"),
        )
    )
    finding = (
        when(col("origin_count") == 0, "edge_only")
        .when(col("edge_count") == 0, "origin_only")
        .otherwise("repeated")
    )
    unmatched = trace_counts.filter(
        (col("edge_count") != 1) | (col("origin_count") != 1)
    )
    return unmatched.select(
        "trace_code", finding.alias("finding"), *trace_counts.columns[1:]
    )


def find_error_spikes(
    requests: DataFrame, baseline_days: int = 7, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Return daily counts per site, flagging days whose error rate exceeds `factor` times the trailing baseline."""
    daily_counts = (
        deduplicate_records(
            requests,
            "request_id",
            "site_id",
            to_date("ts").alias("request_day"),
            "http_status",
        )
        .groupBy("site_id", "request_day")
        .agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
        )
    )
    site_window = Window.partitionBy("site_id").orderBy(unix_date("request_day"))
    baseline_window = site_window.rangeBetween(-baseline_days, -1)
    with_baseline = daily_counts.withColumns(
        {
            "baseline_requests": zeroifnull(F.sum("requests").over(baseline_window)),
            "baseline_errors": zeroifnull(F.sum("server_errors").over(baseline_window)),
        }
    )
    # Cross-multiply the rates as decimals to avoid rounding and overflow.
    observed = col("server_errors").cast("decimal(18,0)") * col("baseline_requests")
    threshold = col("baseline_errors").cast("decimal(18,0)") * (
        col("requests") * factor
    )
    return with_baseline.withColumn(
        "is_spike", (col("server_errors") >= min_errors) & (observed > threshold)
    )


def edge_origin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List forwarded requests that are missing from the origin log, duplicated or missing from the edge log."""
    return reconcile_traces(
        *read_tables(spark, data_dir, "edge_requests", "origin_log")
    )


def site_error_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 7,
    factor: int = 3,
    min_errors: int = 5
) -> DataFrame:
    """Flag days on which a site's server error rate spikes above its trailing baseline (one week by default)."""
    return find_error_spikes(
        read_table(spark, data_dir, "edge_requests"), baseline_days, factor, min_errors
    )
