"""Visitor survival analysis: Kaplan-Meier curves, log-rank tests, and median and mean lifetimes.

Requests are aggregated per visitor, then into counts by category and lifetime. Window functions
run on those counts, so each category's partition has at most one row per day.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.plans.workspace import materialize
from sitemill.sources.tables import read_tables

# Allow for floating-point error, which can push a product of exactly 0.5 slightly higher.
_MEDIAN_THRESHOLD = 0.5 + 1e-12


def visitor_lifetimes(
    requests: DataFrame, sites: DataFrame, quiet_days: int = 7, **covariates: Column
) -> DataFrame:
    """Return each visitor's `lifetime_days`, `departed` flag and the `category` of their first site.

    Observation ends `quiet_days` before the latest date. Visitors active after that cutoff are censored,
    and visitors first seen after it are excluded. `covariates` are taken from the first request.
    """
    cutoff = requests.agg(date_sub(to_date(F.max("ts")), quiet_days)).scalar()
    covariate_columns = (column.alias(name) for name, column in covariates.items())
    visitors = requests.dropna(subset="visitor_id").groupBy("visitor_id")
    visitors = visitors.agg(
        F.min(struct("ts", "request_id", "site_id", *covariate_columns)).alias("first"),
        to_date(F.max("ts")).alias("last_day"),
    )
    lifetimes = (
        visitors.withColumn("cutoff", cutoff)
        .filter("to_date(first.ts) <= cutoff")
        .selectExpr(
            "visitor_id",
            "first.site_id",
            "datediff(least(last_day, cutoff), to_date(first.ts)) AS lifetime_days",
            "last_day <= cutoff AS departed",
            *(f"first.`{name}`" for name in covariates),
        )
    )
    return lookup_join(
        lifetimes, sites.select("site_id", "category"), "site_id", "left"
    ).drop("site_id")


def survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Return the number at risk, `survival` and `log_rank` statistic per `category` and `lifetime_days`."""
    curves = materialize(_kaplan_meier(lifetimes))
    return lookup_join(curves, _log_rank_tests(curves), "category")


def lifetime_summary(
    lifetimes: DataFrame, horizon_days: int = 14, confidence: float = 0.95
) -> DataFrame:
    """Compute each category's median lifetime and restricted mean lifetime up to `horizon_days`.

    The median and its bounds are the first days on which the curve or its log-scale Greenwood band
    falls to 0.5, or null if it never does. A curve that ends early carries its last value forward.
    """
    if horizon_days < 1:
        raise ValueError("the horizon must be at least one day")
    day, at_risk, departed, survival = map(
        col, ("lifetime_days", "at_risk", "departed", "survival")
    )
    asc_window, desc_window = (
        Window.partitionBy("category").orderBy(order) for order in (day, day.desc())
    )
    step_start, step_end = (
        least(bound, lit(horizon_days)) for bound in (day, lead(day).over(asc_window))
    )
    greenwood_term = zeroifnull(try_divide(departed / at_risk, at_risk - departed))
    steps = _kaplan_meier(lifetimes).withColumns(
        {
            "margin": z_critical_value(confidence)
            * sqrt(F.sum(greenwood_term).over(asc_window)),
            "area": survival * (step_end - step_start),
        }
    )
    medians = (
        F.min(
            when(survival * exp(sign * col("margin")) <= _MEDIAN_THRESHOLD, day)
        ).alias(name)
        for name, sign in (("median_days", 0), ("median_low", -1), ("median_high", 1))
    )
    return (
        steps.withColumn("ahead", F.sum("area").over(desc_window))
        .groupBy("category")
        .agg(
            F.max(at_risk).alias("visitors"),
            F.sum(departed).alias("departed"),
            *medians,
            (F.min(step_start) + F.sum("area")).alias("mean_days"),
            sqrt(F.sum(col("ahead") ** 2 * greenwood_term)).alias("mean_error"),
        )
    )


def z_critical_value(confidence: float) -> float:
    """Return the two-sided standard normal critical value for a confidence level."""
    if not 0 < confidence < 1:
        raise ValueError("the confidence must lie between 0 and 1")
    return NormalDist().inv_cdf((1 + confidence) / 2)


def _kaplan_meier(lifetimes: DataFrame) -> DataFrame:
    counts = lifetimes.groupBy("category", "lifetime_days").agg(
        count_if("departed").alias("departed"),
        count_if(~col("departed")).alias("censored"),
    )
    window = Window.partitionBy("category")
    at_risk = F.sum(col("departed") + col("censored")).over(
        window.orderBy(desc("lifetime_days"))
    )
    survival = product(1 - col("departed") / col("at_risk")).over(
        window.orderBy("lifetime_days")
    )
    risk_table = counts.select(
        "category", "lifetime_days", at_risk.alias("at_risk"), "departed", "censored"
    )
    return risk_table.withColumn("survival", survival)


def _log_rank_tests(curves: DataFrame) -> DataFrame:
    """Compute each category's one-vs-rest log-rank chi-square statistic, or null if the variance is zero."""
    previous_lifetime = lag("lifetime_days", default=-1).over(
        Window.partitionBy("category").orderBy("lifetime_days")
    )
    # Fill the days between a category's observed lifetimes: it is still at risk when others have departures.
    daily = (
        curves.withColumn("since", previous_lifetime + 1)
        .withColumn("day", explode(sequence("since", "lifetime_days")))
        .withColumn("departed", expr("IF(day = lifetime_days, departed, 0)"))
    )
    daily = with_group_totals(
        daily, ["day"], everyone=F.sum("at_risk"), leaving=F.sum("departed")
    )
    total_at_risk = col("everyone")
    total_events = col("leaving")
    share = col("at_risk") / col("everyone")
    variance = (
        total_events
        * share
        * (1 - share)
        * (total_at_risk - total_events)
        / greatest(total_at_risk - 1, lit(1))
    )
    excess_events = F.sum(col("departed") - total_events * share)
    return daily.groupBy("category").agg(
        try_divide(excess_events**2, F.sum(variance)).alias("log_rank")
    )


def visitor_survival_curves(
    spark: SparkSession, data_dir: str, *, quiet_days: int = 7
) -> DataFrame:
    """Estimate visitor survival curves by first-site category and test for differences between them."""
    return survival_curves(
        visitor_lifetimes(
            *read_tables(spark, data_dir, "edge_requests", "sites"), quiet_days
        )
    )


def visitor_lifetime_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    quiet_days: int = 7,
    horizon_days: int = 14,
    confidence: float = 0.95,
) -> DataFrame:
    """Report each category's median lifetime with confidence bounds and mean with standard error."""
    lifetimes = visitor_lifetimes(
        *read_tables(spark, data_dir, "edge_requests", "sites"), quiet_days
    )
    return lifetime_summary(lifetimes, horizon_days, confidence)
