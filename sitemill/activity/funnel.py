"""Funnel analysis: user conversion through a sequence of steps."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, to_date, when

from sitemill.functions.times import seconds_between
from sitemill.operators.joins import lookup_join
from sitemill.sources.tables import read_table

_USER_DAY = ["event_day", "user_id"]


def compute_funnel_steps(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Return one row per user, day and zero-based `step` reached, with `started_at` and `reached_at`.

    A step is reached at the earliest event of its type strictly after the previous step. Each step
    uses one join and one min aggregation, so a user's events are never sorted or collected.
    """
    events = events.dropna(subset=["user_id", "ts"]).withColumn(
        "event_day", to_date("ts")
    )
    first_step, *later_steps = (
        events.filter(col("event_type") == step) for step in steps
    )
    started = first_step.groupBy(*_USER_DAY).agg(F.min("ts").alias("started_at"))
    reached = [started.withColumn("reached_at", col("started_at"))]
    for step_events in later_steps:
        eligible = lookup_join(step_events, reached[-1], _USER_DAY).filter(
            col("ts") > col("reached_at")
        )
        reached.append(
            eligible.groupBy(*_USER_DAY, "started_at").agg(
                F.min("ts").alias("reached_at")
            )
        )
    step_dfs = (
        users.withColumn("step", lit(step)) for step, users in enumerate(reached)
    )
    return reduce(DataFrame.unionByName, step_dfs)


def compute_daily_funnel(events: DataFrame) -> DataFrame:
    is_purchase = col("step") == 2
    duration = seconds_between("started_at", "reached_at").cast("double")
    return (
        compute_funnel_steps(events, ["view", "click", "purchase"])
        .groupBy("event_day")
        .agg(
            count_if(col("step") == 0).alias("viewers"),
            count_if(col("step") == 1).alias("clickers"),
            count_if(is_purchase).alias("buyers"),
            avg(when(is_purchase, duration)).alias("mean_seconds"),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each step of the ordered view, click and purchase funnel."""
    return compute_daily_funnel(read_table(spark, data_dir, "events"))
