"""Recommending sites from what visitors read together.

The model is a table of how often one site is taken up shortly before or after another. It is
learned and applied by joins and sums alone. Matrix factorization scored no better here, and it
gathers all visitors of the most popular site in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from sitemill.operators.joins import lookup_join, with_group_totals
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import top_per_group
from sitemill.plans.workspace import (
    materialize,
    resolve_output_folder,
    releases_working_tables,
)
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table

_VISIT_KEYS = ["visitor_id", "site_id"]


def learn_affinities(history: DataFrame, context_sites: int) -> DataFrame:
    """For each `site_id`, the share of its company, `affinity`, that each `companion` makes up.

    `history` has one row per visitor and site, with `first_ts`. Two sites keep company if a
    visitor took them up at most `context_sites` apart. The work is thus linear, and a robot that
    reads every site says no more about a site than a person does.
    """
    taken_up = Window.partitionBy("visitor_id").orderBy("first_ts", "site_id")
    following = array(
        *(lead("site_id", i + 1).over(taken_up) for i in range(context_sites))
    )
    pairs = (
        history.select("site_id", following.alias("following"))
        .select("site_id", explode("following").alias("later"))
        .dropna()
        .selectExpr("stack(2, site_id, later, later, site_id) AS (site_id, companion)")
        .groupBy("site_id", "companion")
        .count()
    )
    with_totals = with_group_totals(pairs, ["site_id"], company=F.sum("count"))
    return with_totals.select(
        "site_id", "companion", (col("count") / col("company")).alias("affinity")
    )


def get_popular_candidates(history: DataFrame, k: int) -> DataFrame:
    """For each visitor just enough of the most visited sites that `k` are new, scored by minus rank."""
    audiences = materialize(
        history.groupBy("site_id")
        .agg(-count("*"), lit(0))
        .toDF("site_id", "fewer", "all")
    )
    ranked = with_lags_and_running_totals(
        audiences, ["all"], ["fewer", "site_id"], totals={"rank": lit(1)}
    )
    ranks = explode(sequence(lit(1), col("count").cast("int") + k)).alias("rank")
    wanted = history.groupBy("visitor_id").count().select("visitor_id", ranks)
    return lookup_join(wanted, ranked, "rank").select(
        *_VISIT_KEYS, (-col("rank")).cast("double").alias("score")
    )


def select_top_unvisited(offers: DataFrame, history: DataFrame, k: int) -> DataFrame:
    unvisited = offers.join(history, _VISIT_KEYS, "left_anti")
    best = top_per_group(unvisited, ["visitor_id"], [desc("score"), "site_id"], k)
    return best.select("visitor_id", "place", "site_id", "score")


def recommend(history: DataFrame, k: int = 5, context_sites: int = 4) -> DataFrame:
    """Each visitor's `k` best unvisited sites, by their summed affinity to the visited ones.

    Where fewer than `k` sites have any affinity, the most visited ones fill the list.
    """
    related = lookup_join(
        history, materialize(learn_affinities(history, context_sites)), "site_id"
    )
    offers = (
        related.select("visitor_id", col("companion").alias("site_id"), "affinity")
        .unionByName(get_popular_candidates(history, k), allowMissingColumns=True)
        .groupBy(*_VISIT_KEYS)
        .agg(coalesce(F.round(F.sum("affinity"), 12), F.max("score")).alias("score"))
    )
    return select_top_unvisited(offers, history, k)


def hit_rates(discoveries: DataFrame, **methods: DataFrame) -> DataFrame:
    """For each method, the share of visitors with a new site who were recommended one of theirs."""
    rates = []
    for name, recommended in methods.items():
        hitter = when(col("place").isNotNull(), col("visitor_id"))
        rates.append(
            discoveries.join(recommended, _VISIT_KEYS, "left").agg(
                lit(name).alias("method"),
                count_distinct("visitor_id").alias("visitors"),
                count_distinct(hitter).alias("hits"),
            )
        )
    return reduce(DataFrame.union, rates).withColumn(
        "hit_rate", try_divide("hits", "visitors")
    )


@releases_working_tables
def site_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 5,
    held_out_days: int = 7,
    context_sites: int = 4,
) -> DataFrame:
    """Recommend sites that each visitor has not visited yet, from what visitors read together.

    Sites count as read together if a visitor took them up at most `context_sites` apart.
    The last `held_out_days` calendar days aren't learned from. Stores the `recommendations`, and
    the `hit_rates` on those days of the model and of simply offering the most visited sites.
    """
    output = resolve_output_folder(spark, output)
    requests = read_table(spark, data_dir, "edge_requests")
    last_day = requests.agg(to_date(F.max("ts"))).scalar()
    visits = (
        requests.dropna(subset="visitor_id")
        .groupBy(*_VISIT_KEYS)
        .agg(F.min("ts").alias("first_ts"))
    )
    visits = visits.withColumn(
        "is_held_out", datediff(last_day, "first_ts") < held_out_days
    )
    # With a visitor's sites side by side, their affinities are added up before any shuffle.
    visits = materialize(
        visits.repartition("visitor_id").sortWithinPartitions("visitor_id")
    )
    history = visits.filter(~col("is_held_out"))

    recommended = recommend(history, k, context_sites)
    stored = (
        StoredTable(spark, f"{output}/recommendations").overwrite(recommended).read()
    )
    most_visited = select_top_unvisited(get_popular_candidates(history, k), history, k)
    discoveries = visits.filter("is_held_out").join(history, "visitor_id", "left_semi")
    rates = hit_rates(discoveries, model=stored, most_visited=most_visited)
    StoredTable(spark, f"{output}/hit_rates").overwrite(rates)
    return stored
