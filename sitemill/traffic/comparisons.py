"""Significance tests of each site's signup rate against the rest of the network.

Visitors are the independent units, and one may appear on both sides of a comparison. A site's variance
therefore has a term for every visitor in the network. The terms for those who never visited the site are
computed as the network total minus that of its own visitors, which avoids a site-visitor cross join.
"""

from math import erfc, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    cume_dist,
    desc,
    greatest,
    lit,
    try_divide,
    zeroifnull,
)

from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables
from sitemill.sources.tables import read_table
from sitemill.traffic.intervals import visitor_counts


@releases_working_tables
def compare_rates(counts: DataFrame) -> DataFrame:
    """Test each site's `signup_rate` against `others_rate`, given rows in the `visitor_counts` schema.

    `z_score` is the rate difference divided by a standard error based on per-visitor residuals from the
    network rate. The Poisson variance is a lower bound, so a small site with no signups isn't significant.
    Selecting sites up to a `q_value` limits the false discovery rate to about that value (Benjamini and Hochberg, 1995).
    A site is tested only if both it and the other sites have views. With no signups at all, every z-score is 0.
    """
    checkpoint = Checkpoint()
    counts = checkpoint.save(
        counts, **{name: zeroifnull(F.sum(name)) for name in ("views", "signups")}
    )
    total_views = checkpoint.metrics["views"]
    total_signups = checkpoint.metrics["signups"]
    pooled_rate = total_signups / max(total_views, 1)
    residuals = counts.withColumn("here", col("signups") - pooled_rate * col("views"))
    checkpoint = Checkpoint()
    total_residual = col("everywhere")
    visitors = residuals.groupBy("visitor_id").agg(F.sum("here").alias("everywhere"))
    visitors = checkpoint.save(visitors, squares=zeroifnull(F.sum(total_residual**2)))

    site_residual = col("here")
    other_residual = total_residual - col("here")
    sites = salted_lookup_join(
        residuals, visitors, ["visitor_id"], ["site_id"]
    ).groupBy("site_id")
    sites = sites.agg(
        F.sum("views").alias("views"),
        F.sum("signups").alias("signups"),
        F.sum(site_residual**2).alias("own"),
        F.sum(site_residual * other_residual).alias("shared"),
        (
            checkpoint.metrics["squares"] + F.sum(other_residual**2 - total_residual**2)
        ).alias("others"),
    )
    views, signups, site_sum_sq, cross_term, other_sum_sq = map(
        col, ("views", "signups", "own", "shared", "others")
    )
    other_views = total_views - views
    observed_variance = (
        site_sum_sq / views**2
        - 2 * cross_term / views / other_views
        + other_sum_sq / other_views**2
    )
    std_error = F.sqrt(
        greatest(observed_variance, pooled_rate / views + pooled_rate / other_views)
    )
    signup_rate = signups / views
    others_rate = (total_signups - signups) / other_views
    scored_sites = sites.filter((views > 0) & (other_views > 0)).select(
        "site_id",
        "views",
        "signups",
        signup_rate.alias("signup_rate"),
        others_rate.alias("others_rate"),
        zeroifnull(try_divide(signup_rate - others_rate, std_error)).alias("z_score"),
    )
    return _with_significance(materialize(scored_sites))


def _with_significance(sites: DataFrame) -> DataFrame:
    """Add the two-sided `p_value` and the `q_value`. The global windows hold only one narrow row per site."""

    @arrow_udf("double")
    def two_sided_p_value(z_scores: pa.Array) -> pa.Array:
        return pa.array(
            [erfc(abs(z_score) / sqrt(2)) for z_score in z_scores.to_pylist()],
            pa.float64(),
        )

    by_p_value_desc = Window.partitionBy(lit(0)).orderBy(desc("p_value"))
    rank_fraction = cume_dist().over(Window.partitionBy(lit(0)).orderBy("p_value"))
    return (
        sites.withColumn("p_value", two_sided_p_value("z_score"))
        .withColumn("q_value", col("p_value") / rank_fraction)
        .withColumn("q_value", F.min("q_value").over(by_p_value_desc))
    )


def signup_rate_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each site's signup rate differs significantly from that of the other sites."""
    return compare_rates(visitor_counts(read_table(spark, data_dir, "beacons")))
