"""Signup attribution to external referrer hosts.

Signups are never joined directly to their touches, since one heavy visitor may have millions of both.
Instead, each visitor's touches are indexed, so a signup's lookback window becomes an index range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, stack

from sitemill.functions import json_values as json
from sitemill.functions.numbers import sum_or_zero
from sitemill.functions.times import minutes
from sitemill.functions.web import bare_host, referrer_host
from sitemill.operators.joins import lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.evaluation import with_computed
from sitemill.plans.workspace import materialize, releases_working_tables
from sitemill.sources.tables import read_tables

_OPENS, _TOUCH, _CLOSES = range(3)
_CREDIT_COLUMNS = ["first_touch", "last_touch", "shared_credit"]


def find_signups(beacons: DataFrame) -> DataFrame:
    with_kind = with_computed(
        beacons, "kind", json.get_member(json.parse_object_members("payload"), "kind")
    )
    signups = with_kind.filter(json.as_string(col("kind")) == "signup")
    return deduplicate_records(
        signups, "beacon_id", "site_id", "visitor_id", "received_at"
    )


def find_touches(requests: DataFrame, sites: DataFrame) -> DataFrame:
    """Return requests from known visitors that were referred by a `source_host` outside the network."""
    with_referrer = with_computed(requests, "source_host", referrer_host("referrer"))
    internal_hosts = sites.select(bare_host("host").alias("source_host"))
    external_referrals = lookup_join(
        with_referrer.dropna(subset=["visitor_id", "source_host"]),
        internal_hosts,
        "source_host",
        "left_anti",
    )
    return deduplicate_records(
        external_referrals, "request_id", "visitor_id", "ts", "source_host"
    )


@releases_working_tables
def attribute(signups: DataFrame, touches: DataFrame, days: int = 7) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of signups per site and source host."""
    signups = materialize(signups)
    touches, ranges = _index_touches(signups, touches, days)
    attributed = ranges.filter("low < high")
    endpoints = attributed.selectExpr(
        "visitor_id",
        "site_id",
        "stack(2, low, 1, 0, high - 1, 0, 1) AS (number, first_touch, last_touch)",
    )
    unattributed = ranges.filter("low = high").select(
        "site_id", *(lit(1).alias(name) for name in _CREDIT_COLUMNS)
    )
    credits = lookup_join(endpoints, touches, ["visitor_id", "number"])
    for extra_credits in (
        unattributed,
        _compute_linear_attribution(attributed, touches),
    ):
        credits = credits.unionByName(extra_credits, allowMissingColumns=True)
    return credits.groupBy("site_id", "source_host").agg(
        *(sum_or_zero(name).alias(name) for name in _CREDIT_COLUMNS)
    )


def _index_touches(
    signups: DataFrame, touches: DataFrame, days: int
) -> tuple[DataFrame, DataFrame]:
    """Return touches with a zero-based `number` per visitor, and signups with their touch range [`low`, `high`)."""
    window_start = col("received_at") - minutes(days * 24 * 60)
    window_bounds = stack(
        lit(2), window_start, lit(_OPENS), "received_at", lit(_CLOSES)
    ).alias("ts", "event")
    candidate_touches = lookup_join(
        touches, signups.select("visitor_id").distinct(), "visitor_id", "left_semi"
    )
    timeline = signups.select(
        "visitor_id", "site_id", col("beacon_id").alias("id"), window_bounds
    ).unionByName(
        candidate_touches.withColumnRenamed("request_id", "id").withColumn(
            "event", lit(_TOUCH)
        ),
        allowMissingColumns=True,
    )
    is_touch = col("event") == _TOUCH
    running_counts = with_lags_and_running_totals(
        timeline,
        ["visitor_id"],
        ["ts", "event", "id"],
        totals={"so_far": is_touch.cast("int")},
    )
    running_counts = materialize(running_counts.dropna(subset="visitor_id"))
    ranges = running_counts.filter(~is_touch).groupBy("id", "visitor_id", "site_id")
    ranges = ranges.agg(
        F.min("so_far").alias("low"), F.max("so_far").alias("high")
    ).drop("id")
    anonymous_ranges = signups.filter("visitor_id IS NULL").selectExpr(
        "visitor_id", "site_id", "0", "0"
    )
    indexed_touches = running_counts.filter(is_touch).selectExpr(
        "visitor_id", "so_far - 1 AS number", "source_host"
    )
    return indexed_touches, ranges.union(anonymous_ranges)


def _compute_linear_attribution(ranges: DataFrame, touches: DataFrame) -> DataFrame:
    """Sum linear credit by dyadic block. Each range splits into at most two aligned blocks per power of two."""
    block_keys = ["visitor_id", "level", "block"]
    levels = ranges.withColumn(
        "level", expr("explode(sequence(0, length(bin(high - low)) - 1))")
    )
    shares = (
        levels.selectExpr(
            "*",
            "shiftright(low - 1, level) + 1 AS first",
            "shiftright(high, level) AS beyond",
        )
        .filter("first < beyond")
        .selectExpr(
            "*",
            "stack(2, IF(first % 2 = 1, first, NULL), IF(beyond % 2 = 1, beyond - 1, NULL)) AS block",
        )
        .dropna(subset="block")
        .groupBy(*block_keys, "site_id")
        .agg(expr("sum(1 / (high - low)) AS share"))
    )
    host_counts = (
        lookup_join(
            touches, levels.select("visitor_id", "level").distinct(), "visitor_id"
        )
        .withColumn("block", expr("shiftright(number, level)"))
        .groupBy(*block_keys, "source_host")
        .count()
    )
    return lookup_join(host_counts, shares, block_keys).selectExpr(
        "site_id", "source_host", "share * count AS shared_credit"
    )


def signup_attribution(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Attribute each site's signups to the external hosts that referred the visitor in the preceding `days`.

    A signup without such a referral is attributed to the null host.
    """
    beacons, requests, sites = read_tables(
        spark, data_dir, "beacons", "edge_requests", "sites"
    )
    return attribute(find_signups(beacons), find_touches(requests, sites), days)
