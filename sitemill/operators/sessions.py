"""Sessionization: split each key's events wherever inactivity exceeds a given gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from sitemill.functions.times import minutes, period_start


def session_fragments(
    events: DataFrame, keys: Sequence[str], ts_col: str, gap_minutes: int, *aggs: Column
) -> DataFrame:
    """Aggregate each key's events into tumbling windows of `gap_minutes`, with `started_at` and `ended_at`.

    A session break can't occur within such a window, so each output row belongs to exactly one
    session. This is a plain aggregation with a map-side combine. Even for the hottest key, the
    row count is bounded by the time range: 48 per day for a 30-minute gap.
    """
    grouped = events.groupBy(*keys, period_start(ts_col, gap_minutes).alias("_period"))
    return grouped.agg(
        F.min(ts_col).alias("started_at"), F.max(ts_col).alias("ended_at"), *aggs
    ).drop("_period")


def join_fragments(
    fragments: DataFrame, keys: Sequence[str], gap_minutes: int, *aggs: Column
) -> DataFrame:
    """Merge fragments into sessions, with `session_no` starting at 1 for each key.

    Fragments may overlap and may include previously computed sessions.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    last_seen = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "_after_pause", col("started_at") > last_seen + minutes(gap_minutes)
        )
        .withColumn(
            "session_no", (count_if("_after_pause").over(window) + 1).cast("int")
        )
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggs
        )
    )
