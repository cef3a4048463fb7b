"""Visitor sessionization and weekly cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    flatten,
    size,
    struct,
)

from sitemill.functions.times import week_start
from sitemill.operators.ranking import deduplicate_records
from sitemill.operators.sessions import join_fragments, session_fragments
from sitemill.sources.tables import read_table


def sessionize(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per visitor and session. A gap strictly longer than `gap_minutes` starts a new session.

    Only each session's set of sites is collected, and its size is bounded by the number of sites.
    """
    identified = requests.filter(col("visitor_id").isNotNull())
    request = struct("ts", "request_id", "uri")
    fragments = session_fragments(
        deduplicate_records(
            identified, "request_id", "visitor_id", "ts", "site_id", "uri"
        ),
        ["visitor_id"],
        "ts",
        gap_minutes,
        count("*").alias("requests"),
        collect_set("site_id").alias("sites"),
        F.min(request).alias("entry"),
        F.max(request).alias("exit"),
    )
    return join_fragments(
        fragments,
        ["visitor_id"],
        gap_minutes,
        F.sum("requests").alias("requests"),
        size(array_distinct(flatten(collect_list("sites"))))
        .cast("long")
        .alias("site_count"),
        F.min("entry")["uri"].alias("entry_uri"),
        F.max("exit")["uri"].alias("exit_uri"),
    )


def retention_by_cohort(requests: DataFrame) -> DataFrame:
    """Compute active visitors and retention by week for each weekly cohort of new visitors.

    Both windows have at most one row per calendar week in each partition.
    """
    identified = requests.filter(col("visitor_id").isNotNull())
    active_weeks = identified.select(
        "visitor_id", week_start("ts").alias("week")
    ).distinct()
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def visitor_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each visitor's requests across all sites using an inactivity timeout."""
    return sessionize(read_table(spark, data_dir, "edge_requests"), gap_minutes)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each week's new visitors who return in later weeks."""
    return retention_by_cohort(read_table(spark, data_dir, "edge_requests"))
