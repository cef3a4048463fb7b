"""Incremental sessionization of requests into visits, which late requests can extend or merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from sitemill.functions.numbers import sum_or_zero
from sitemill.functions.times import minutes
from sitemill.operators.joins import lookup_join
from sitemill.operators.sessions import join_fragments, session_fragments
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import Layout, StoredTable
from sitemill.streaming.days import append_first_seen_records
from sitemill.streaming.runner import read_arrivals, read_result, run_stream
from sitemill.traffic.visits import VISIT_GAP_MINUTES, VISIT_KEYS

_BY_LAST_DAY = Layout(partition_by="day", sort_by=["started_at"])
_ROW_KEYS = ["day", *VISIT_KEYS, "started_at"]
_VISITS_SCHEMA = (
    "site_id bigint, visitor_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "requests bigint, bytes_total bigint"
)


def update_visits(requests: DataFrame, output: str, batch: int) -> None:
    """Extend, merge or create stored `visits` from a batch's new requests.

    Only visits within the session gap of a new request can change. Their rows are deleted and
    replaced with the merged visits, so even a very late request writes just a few rows.
    """
    identified = requests.dropna(subset="visitor_id").select(
        "request_id", *VISIT_KEYS, "ts", "bytes_sent"
    )
    new_requests = append_first_seen_records(
        identified, f"{output}/requests", "request_id", "ts", batch
    )
    agg_exprs = count("*").alias("requests"), sum_or_zero("bytes_sent").alias(
        "bytes_total"
    )
    fragments = _with_day(
        session_fragments(new_requests, VISIT_KEYS, "ts", VISIT_GAP_MINUTES, *agg_exprs)
    )
    table = StoredTable(requests.sparkSession, f"{output}/visits", _BY_LAST_DAY).create(
        fragments
    )
    with working_tables():
        fragments = materialize(fragments)
        affected = (
            materialize(_read_adjacent_visits(fragments, table))
            if table.partitions
            else table.read()
        )
        sums = (F.sum(column).alias(column) for column in ("requests", "bytes_total"))
        merged = join_fragments(
            affected.unionByName(fragments), VISIT_KEYS, VISIT_GAP_MINUTES, *sums
        )
        table.merge(
            _with_day(merged.drop("session_no")),
            _ROW_KEYS,
            None,
            batch,
            affected.select(*_ROW_KEYS),
        )


def _read_adjacent_visits(fragments: DataFrame, table: StoredTable) -> DataFrame:
    """Read the stored visits within the session gap of any fragment.

    A visit can end on any later day, so files in later partitions are skipped by `started_at` instead.
    """
    gap = minutes(VISIT_GAP_MINUTES)
    bounds = fragments.select(
        *VISIT_KEYS, col("started_at") - gap, col("ended_at") + gap
    )
    bounds = bounds.toDF(*VISIT_KEYS, "earliest", "latest")
    min_day, max_ts = bounds.selectExpr(
        "string(date(min(earliest)))", "string(max(latest))"
    ).first()
    existing = table.read(
        [day for day in table.partitions if min_day and day >= min_day]
    )
    candidates = existing.filter(col("started_at") <= lit(max_ts).cast("timestamp_ntz"))
    adjacent = lookup_join(candidates, bounds, VISIT_KEYS).filter(
        "started_at <= latest AND ended_at >= earliest"
    )
    return adjacent.select(*existing.columns).distinct()


def _with_day(visits: DataFrame) -> DataFrame:
    return visits.withColumn("day", to_date("ended_at"))


def stream_site_visits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain visits per site and visitor, extending and merging them when late requests arrive."""
    output = resolve_output_folder(spark, output)
    requests = read_arrivals(spark, data_dir, "edge_requests", files_per_batch)
    run_stream(requests, output, update_visits, follow)
    return read_result(spark, f"{output}/visits", _VISITS_SCHEMA)
