"""Visit metrics. A visit is one visitor's session on one site, with a 30-minute inactivity timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, struct

from sitemill.functions.times import seconds_between
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import first_per_key
from sitemill.operators.sessions import join_fragments, session_fragments
from sitemill.plans.workspace import materialize
from sitemill.sources.tables import read_table
from sitemill.traffic.pages import page_views

VISIT_KEYS = ["site_id", "visitor_id"]
VISIT_GAP_MINUTES = 30


def summarize_landings(requests: DataFrame) -> DataFrame:
    """Compute the visit count, bounce rate, mean views and mean visit duration for each landing page."""
    first_view = F.min(struct("ts", "request_id", "page")).alias("first_view")
    fragments = session_fragments(
        page_views(requests),
        VISIT_KEYS,
        "ts",
        VISIT_GAP_MINUTES,
        first_view,
        count("*").alias("views"),
    )
    landing_page = F.min("first_view")["page"].alias("page")
    views = F.sum("views").alias("views")
    return (
        join_fragments(fragments, VISIT_KEYS, VISIT_GAP_MINUTES, landing_page, views)
        .groupBy("site_id", "page")
        .agg(
            count("*").alias("visits"),
            (count_if(col("views") == 1) / count("*")).alias("bounce_rate"),
            avg("views").alias("mean_views"),
            avg(seconds_between("started_at", "ended_at").cast("double")).alias(
                "mean_seconds"
            ),
        )
    )


def find_peak_visits(requests: DataFrame) -> DataFrame:
    """Return each site's peak number of concurrent visits and the time it was first reached.

    A visit is active from its first request to its last, inclusive. A per-site running total adds 1
    at each start and subtracts 1 at each end, which avoids comparing visits pairwise.
    """
    identified = requests.filter(col("visitor_id").isNotNull())
    fragments = session_fragments(identified, VISIT_KEYS, "ts", VISIT_GAP_MINUTES)
    deltas = materialize(
        join_fragments(fragments, VISIT_KEYS, VISIT_GAP_MINUTES)
        .selectExpr(
            "site_id",
            "stack(2, started_at, false, 1, ended_at, true, -1) AS (ts, is_end, change)",
        )
        .groupBy("site_id", "ts", "is_end")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = with_lags_and_running_totals(
        deltas, ["site_id"], ["ts", "is_end"], totals={"peak_visits": col("change")}
    )
    peaks = first_per_key(concurrency, ["site_id"], [desc("peak_visits"), "ts"])
    return peaks.select("site_id", "peak_visits", col("ts").alias("peak_at"))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit counts and engagement metrics for each landing page."""
    return summarize_landings(read_table(spark, data_dir, "edge_requests"))


def site_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's peak number of concurrent visits for capacity planning."""
    return find_peak_visits(read_table(spark, data_dir, "edge_requests"))
