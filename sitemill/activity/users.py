"""Active user counts and per-user event value deltas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    isnull,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from sitemill.functions.numbers import finite_or_null
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.sources.tables import read_table, with_row_id

_DAYS_PER_WEEK = 7


def count_active_users(events: DataFrame) -> DataFrame:
    """Return each day's event count and exact daily and trailing 7-day active user counts.

    Each active day is expanded into a span that ends before the user's next active day, capped at
    a week. A user's spans never overlap, so no distinct count is needed.
    """
    user_days = (
        events.filter(col("ts").isNotNull())
        .groupBy("user_id", to_date("ts").alias("active_day"))
        .count()
    )
    next_day = lead("active_day").over(
        Window.partitionBy("user_id").orderBy("active_day")
    )
    spans = (
        user_days.withColumn(
            "days", least(datediff(next_day, "active_day"), lit(_DAYS_PER_WEEK))
        )
        .groupBy("active_day", "days")
        .agg(F.sum("count").alias("events"), count("user_id").alias("users"))
    )
    is_active_day = col("offset") == 0
    return (
        spans.withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("active_day", "offset").alias("event_day"))
        .agg(
            F.sum(when(is_active_day, col("events"))).alias("event_count"),
            F.sum(when(is_active_day, col("users"))).alias("daily_users"),
            F.sum("users").alias("weekly_users"),
        )
        .filter(col("event_count").isNotNull())
    )


def compute_value_deltas(events: DataFrame) -> DataFrame:
    """Number each user's events chronologically and compute value deltas and running totals.

    `events` must have a `row_id` to break ties between duplicate rows (see `with_row_id`).
    """
    cleaned = events.dropna(subset=["user_id", "ts"]).withColumn(
        "event_value", finite_or_null("value")
    )
    ordered = with_lags_and_running_totals(
        cleaned.withColumn("is_missing", isnull("event_value")),
        ["user_id"],
        ["ts", "event_id", "is_missing", "event_value", "row_id"],
        previous={"value_before": "event_value"},
        totals={"seq": lit(1), "running_total": col("event_value")},
    )
    delta = (col("event_value") - col("value_before")).alias("value_change")
    return ordered.select(
        "user_id", "seq", "event_id", "ts", "event_value", delta, "running_total"
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and trailing 7-day active user counts."""
    return count_active_users(read_table(spark, data_dir, "events"))


def user_value_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each user's events and compute the delta from the previous value and a running total."""
    return compute_value_deltas(with_row_id(read_table(spark, data_dir, "events")))
