"""Confidence intervals for signup rates, using a visitor-level Poisson bootstrap (Chamandy et al., 2012).

The sum of m visitors' weights is a single Poisson draw with mean m. Visitors with identical counts are
therefore grouped, so sampling cost scales with a site's few distinct counts, not its number of visitors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from sitemill.functions import json_values as json
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.evaluation import with_computed
from sitemill.sources.tables import read_table

_INTERVALS_SCHEMA = (
    "site_id bigint, visitors bigint, views bigint, signups bigint, signup_rate double, rate_low double, "
    "rate_high double"
)


def visitor_counts(beacons: DataFrame) -> DataFrame:
    """Count `views` and `signups` per site and known visitor with at least one view or signup beacon."""
    with_kind = with_computed(
        beacons.dropna(subset="visitor_id"),
        "kind",
        json.get_member(json.parse_object_members("payload"), "kind"),
    )
    kind = json.as_string(col("kind"))
    events = deduplicate_records(
        with_kind.filter(kind.isin("view", "signup")),
        "beacon_id",
        "site_id",
        "visitor_id",
        "kind",
    )
    return events.groupBy("site_id", "visitor_id").agg(
        count_if(kind == "view").alias("views"),
        count_if(kind == "signup").alias("signups"),
    )


def bootstrap_rates(
    counts: DataFrame, confidence: float = 0.95, draws: int = 4_000, seed: int = 0
) -> DataFrame:
    """Compute each site's `signup_rate` per view, with confidence bounds `rate_low` and `rate_high`.

    Sites with no views are excluded, and resamples with zero weighted views are discarded.
    The random draws depend only on the seed and the site.
    """
    if not 0 < confidence < 1 or draws < 100:
        raise ValueError(
            "the confidence must lie between 0 and 1, and there must be at least 100 draws"
        )

    def bootstrap_site(site_counts: pa.Table) -> pa.Table:
        site_id = site_counts["site_id"][0].as_py()
        groups = site_counts.sort_by([("views", "ascending"), ("signups", "ascending")])
        sizes = groups["count"].to_numpy()
        count_pairs = np.column_stack([groups["views"], groups["signups"]])
        rng = np.random.default_rng([seed, site_id % 2**64])
        weighted_totals = np.zeros((2, draws))
        for size, count_pair in zip(sizes, count_pairs):
            weighted_totals += np.outer(count_pair, rng.poisson(size, draws))
        views, signups = weighted_totals[:, weighted_totals[0] > 0]
        bounds = np.quantile(
            signups / views,
            [(1 - confidence) / 2, (1 + confidence) / 2],
            method="inverted_cdf",
        )
        views, signups = sizes @ count_pairs
        values = site_id, sizes.sum(), views, signups, signups / views, *bounds
        return pa.table(
            {
                field.split()[0]: [value]
                for field, value in zip(_INTERVALS_SCHEMA.split(","), values)
            }
        )

    groups = counts.groupBy("site_id", "views", "signups").count()
    groups = groups.withColumn(
        "most_views", F.max("views").over(Window.partitionBy("site_id"))
    )
    return (
        groups.filter("most_views > 0")
        .groupBy("site_id")
        .applyInArrow(bootstrap_site, _INTERVALS_SCHEMA)
    )


def signup_rate_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    confidence: float = 0.95,
    draws: int = 4_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate a confidence interval for each site's signups per view, treating visitors as independent."""
    return bootstrap_rates(
        visitor_counts(read_table(spark, data_dir, "beacons")), confidence, draws, seed
    )
