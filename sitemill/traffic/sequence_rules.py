"""Sequential rules that predict a later page in a visit from a frequent sequence of earlier pages.

Every subsequence of a frequent sequence is also frequent, so all metrics can be derived from the mined
sequences. Each sequence's immediate subsequences are generated by dropping one page at a time, which
avoids pairwise comparisons (closed sequences follow Yan, Han and Afshar, SDM 2003).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.workspace import (
    materialize,
    releases_working_tables,
    working_tables,
)
from sitemill.sources.tables import read_table
from sitemill.traffic.sequences import mine_sequences, sessionize_views


@releases_working_tables
def sequence_rules(sequences: DataFrame, site_visits: DataFrame) -> DataFrame:
    """Convert each mined sequence of two or more pages into a rule `pages_before` -> `later_page`.

    `confidence` is the fraction of visits containing `pages_before` that go on to view `later_page`.
    `lift` divides that by the page's support across all of the site's visits (`all_visits` in
    `site_visits`). A rule `is_closed` if no supersequence has the same visit count, and
    `is_maximal` if no supersequence is frequent.
    """
    singletons = sequences.filter("sequence_length = 1")
    singletons = salted_lookup_join(
        singletons, site_visits, ["site_id"], ["page_sequence"]
    )
    base_rates = singletons.selectExpr(
        "site_id", "page_sequence[0] AS later_page", "visits / all_visits AS usual"
    )
    antecedents = sequences.selectExpr(
        "site_id", "page_sequence AS pages_before", "visits AS visits_before"
    )
    rules = sequences.filter("sequence_length > 1").selectExpr(
        "*",
        "slice(page_sequence, 1, sequence_length - 1) AS pages_before",
        "element_at(page_sequence, -1) AS later_page",
    )
    for lookup, join_key in (
        (antecedents, "pages_before"),
        (materialize(base_rates), "later_page"),
    ):
        rules = salted_lookup_join(
            rules, lookup, ["site_id", join_key], ["page_sequence"]
        )
    return rules.join(
        _best_extensions(sequences), ["site_id", "page_sequence"], "left"
    ).selectExpr(
        "site_id",
        "pages_before",
        "later_page",
        "visits",
        "visitors",
        "visits / visits_before AS confidence",
        "visits / visits_before / usual AS lift",
        "NOT visits <=> extended_visits AS is_closed",
        "extended_visits IS NULL AS is_maximal",
    )


def _best_extensions(sequences: DataFrame) -> DataFrame:
    """Return `extended_visits`, the maximum visit count of each sequence's frequent one-page extensions."""
    leave_one_out = "transform(page_sequence, (_, gap) -> filter(page_sequence, (page, place) -> place != gap))"
    extensions = sequences.filter("sequence_length > 2")
    subsequences = extensions.selectExpr(
        "site_id", f"explode({leave_one_out}) AS page_sequence", "visits"
    )
    return subsequences.groupBy("site_id", "page_sequence").agg(
        F.max("visits").alias("extended_visits")
    )


def page_sequence_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    min_visitors: int = 3,
    one_in: int = 200,
) -> DataFrame:
    """Mine rules that predict a later page in a visit from earlier pages, with confidence and lift."""
    with working_tables() as keep:
        views = materialize(
            sessionize_views(read_table(spark, data_dir, "edge_requests"), gap_minutes)
        )
        site_visits = views.groupBy("site_id").agg(
            count_distinct("visitor_id", "visit_no").alias("all_visits")
        )
        return keep(
            sequence_rules(
                mine_sequences(views, min_visitors, one_in), materialize(site_visits)
            )
        )
