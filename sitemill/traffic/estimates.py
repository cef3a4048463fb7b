"""Approximate metrics from sketches and samples whose size is independent of traffic volume."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from sitemill.functions.times import week_start
from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import top_per_group, deduplicate_records
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table

# 2^14 registers take about 8 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 5_000


def sketch_daily_visitors(requests: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch per site and day. Sketches ignore duplicates, so no deduplication is needed."""
    return (
        requests.filter(col("visitor_id").isNotNull())
        .groupBy("site_id", to_date("ts").alias("request_day"))
        .agg(hll_sketch_agg("visitor_id", _REGISTER_BITS).alias("sketch"))
    )


def estimate_weekly_visitors(daily_sketches: DataFrame) -> DataFrame:
    return daily_sketches.groupBy(
        "site_id", week_start("request_day").alias("week_start")
    ).agg(
        count("*").cast("int").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors_estimate"),
    )


def estimate_latencies(requests: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latencies per site, with the exact count and maximum."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "latency_ms", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        deduplicate_records(
            requests.filter(col("latency_ms").isNotNull()),
            "request_id",
            "site_id",
            "latency_ms",
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("measured"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def find_heavy_clients(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Find client IPs with at least `share` of a day's requests. Some just below it may also be included.

    Tasks shuffle one frequent-items sketch per day instead of a count per IP. The error of an
    m-item sketch is less than 3.5/m of the total, which here is under a tenth of `share`.
    """
    threshold = 0.9 * share
    candidates = expr(f"approx_top_k(client_ip, {ceil(2 / share)}, {ceil(60 / share)})")
    requests_with_ip = requests.filter(col("client_ip").isNotNull())
    return (
        deduplicate_records(
            requests_with_ip,
            "request_id",
            to_date("ts").alias("request_day"),
            "client_ip",
        )
        .groupBy("request_day")
        .agg(candidates.alias("candidates"), count("*").alias("day_requests"))
        .select(
            "request_day",
            inline("candidates").alias("client_ip", "requests_estimate"),
            "day_requests",
        )
        .filter(col("requests_estimate") >= col("day_requests") * threshold)
    )


def sample_per_site(requests: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Randomly sample up to `size` requests per site, weighted by inverse sampling probability.

    The requests with the lowest hashes are selected, so the sample is deterministic regardless of
    row order or retries.
    """
    deduplicated = deduplicate_records(requests, "request_id", "site_id", "ts", "uri")
    sampled = top_per_group(
        deduplicated,
        ["site_id"],
        [xxhash64(lit(seed), "request_id"), "request_id"],
        size,
    )
    weight = count("*") / least(count("*"), lit(size))
    weights = deduplicated.groupBy("site_id").agg(weight.alias("sample_weight"))
    return lookup_join(sampled, weights, "site_id").drop("place")


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily visitor sketches and merge them to estimate unique visitors per site and week."""
    sketches = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        Layout(sort_by=["request_day", "site_id"]),
    )
    sketches.overwrite(
        sketch_daily_visitors(read_table(spark, data_dir, "edge_requests"))
    )
    return estimate_weekly_visitors(sketches.read())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's median and tail latencies."""
    return estimate_latencies(read_table(spark, data_dir, "edge_requests"))


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: client IPs that account for a large share of a day's traffic."""
    return find_heavy_clients(read_table(spark, data_dir, "edge_requests"), share)


def stratified_request_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a weighted random sample of requests, stratified by site so that small sites are represented."""
    return sample_per_site(read_table(spark, data_dir, "edge_requests"), size, seed)
