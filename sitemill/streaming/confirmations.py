"""Match forwarded requests to the origin log lines that confirm them.

Spark's stream-stream outer join requires a watermark and drops late data. Here both sides are
persisted instead, so a request stays unconfirmed only until its log line arrives, however late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, to_date

from sitemill.functions.times import minutes, period_start, seconds_between
from sitemill.functions.web import trailing_trace_code
from sitemill.operators.joins import with_group_totals
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.logs import list_distinct_hours, read_hours
from sitemill.sources.store import StoredTable
from sitemill.streaming.days import BY_DAY, append_first_seen_records
from sitemill.streaming.runner import read_arrivals, read_result, run_stream

_WAIT_MINUTES = 10
_MATCHES_SCHEMA = "request_id bigint, line_id bigint, site_id bigint, ts timestamp_ntz, server_name string, delay_us bigint"


def match_lines(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join requests to log lines with the same `trace_code` received within the next ten minutes.

    Each line is replicated to its own ten-minute time bucket and the previous one. Including the
    bucket in the join key reduces skew from reused trace codes and compares only rows close in time.
    """
    periods = array(col("own_period"), col("own_period") - minutes(_WAIT_MINUTES))
    candidates = (
        lines.withColumn("own_period", period_start("received_at", _WAIT_MINUTES))
        .withColumn("offered_to", explode(periods))
        .selectExpr(
            "line_id", "server_name", "received_at", "trace_code AS code", "offered_to"
        )
    )
    in_window = col("received_at").between(
        col("ts"), col("ts") + minutes(_WAIT_MINUTES)
    )
    join_condition = (
        (col("code") == col("trace_code"))
        & (col("offered_to") == col("period"))
        & in_window
    )
    delay = (seconds_between("ts", "received_at") * 1_000_000).cast("long")
    return (
        requests.withColumn("period", period_start("ts", _WAIT_MINUTES))
        .join(candidates, join_condition, "left")
        .select(
            "request_id",
            "line_id",
            "site_id",
            "ts",
            "server_name",
            delay.alias("delay_us"),
        )
    )


def update_matches(records: DataFrame, output: str, batch: int) -> None:
    """Append a batch's new requests and log lines, and match only those to stored records close in time."""
    spark = records.sparkSession
    requests = records.dropna(subset="request_id").select(
        "request_id", "site_id", "ts", "trace_code"
    )
    lines = records.dropna(subset="line_id").select(
        "line_id", "server_name", "received_at", "trace_code"
    )
    new_requests = append_first_seen_records(
        requests, f"{output}/requests", "request_id", "ts", batch
    )
    new_lines = append_first_seen_records(
        lines, f"{output}/lines", "line_id", "received_at", batch
    )

    requests_table, lines_table = (
        StoredTable(spark, f"{output}/{name}") for name in ("requests", "lines")
    )
    candidate_lines = read_hours(
        lines_table,
        "received_at",
        list_distinct_hours(new_requests, "ts"),
        _WAIT_MINUTES,
    )
    updates = match_lines(new_requests, candidate_lines)
    matches_table = StoredTable(spark, f"{output}/matches", BY_DAY)
    if matches_table.exists:
        candidate_requests = read_hours(
            requests_table,
            "ts",
            list_distinct_hours(new_lines, "received_at"),
            _WAIT_MINUTES,
        )
        existing_requests = candidate_requests.join(
            new_requests, "request_id", "left_anti"
        )
        updates = updates.union(
            match_lines(existing_requests, new_lines).dropna(subset="line_id")
        )
    matches_table.merge(
        updates.withColumn("day", to_date("ts")),
        ["request_id"],
        _drop_superseded_unmatched,
        batch,
    )


def _drop_superseded_unmatched(matches: DataFrame) -> DataFrame:
    """Drop a request's unmatched row once the request has a matching log line."""
    with_line_counts = with_group_totals(
        matches, ["request_id"], lines=count("line_id")
    )
    return with_line_counts.filter("line_id IS NOT NULL OR lines = 0").drop("lines")


def stream_edge_origin_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Join the forwarded request and origin log streams, keeping unconfirmed requests in the result."""
    output = resolve_output_folder(spark, output)
    requests = read_arrivals(spark, data_dir, "edge_requests", files_per_batch)
    lines = read_arrivals(spark, data_dir, "origin_log", files_per_batch)
    records = requests.select("request_id", "site_id", "ts", "trace_code").unionByName(
        lines.withColumn("trace_code", trailing_trace_code("raw_line")).drop(
            "raw_line"
        ),
        allowMissingColumns=True,
    )
    run_stream(
        records.filter(col("trace_code").isNotNull()), output, update_matches, follow
    )
    return read_result(spark, f"{output}/matches", _MATCHES_SCHEMA)
