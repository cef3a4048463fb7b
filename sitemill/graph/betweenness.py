"""Betweenness centrality by adaptive sampling: the sample grows until its standard errors are small enough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod, sqrt, xxhash64

from sitemill.graph.links import LinkGraph
from sitemill.graph.path_shares import (
    sum_contributions,
    shares_in_blocks,
    shares_in_tasks,
)
from sitemill.plans.workspace import Checkpoint, releases_working_tables

# For each estimate, four standard errors must fit within an absolute plus a relative tolerance.
_ERROR_FLOOR = 0.003
_ERROR_SHARE = 0.1
_STANDARD_ERRORS = 4
# The sum of the standard errors must not exceed this fraction of the sum of the estimates.
_RELATIVE_TOTAL_ERROR = 0.15


@releases_working_tables
def betweenness(
    graph: LinkGraph,
    exact: bool = False,
    first_searches: int = 4_096,
    task_links: int = 2_000_000,
    seed: int = 0,
    of_links: bool = False,
) -> DataFrame:
    """Compute each node's mean fraction of the directed shortest paths between pairs of other nodes.

    Each node is the source of one forward and one backward search, and `exact` runs all of them.
    Otherwise about `first_searches` are sampled, and the sample doubles until the error tolerances are
    met. The estimates are unbiased, and a node on no shortest path always gets 0.

    Graphs with up to `task_links` links are sent whole to the tasks; larger ones are partitioned into
    blocks. This affects performance only, not the result.

    With `of_links`, compute edge betweenness over all node pairs, including the link's own endpoints.
    """
    n_nodes = graph.nodes.count()
    elements = graph.links if of_links else graph.nodes
    n_pairs = (n_nodes - 1) * (n_nodes if of_links else n_nodes - 2)
    compute_shares = (
        shares_in_tasks if graph.links.count() <= task_links else shares_in_blocks
    )
    all_searches = graph.nodes.selectExpr(
        "node AS source", "explode(array(true, false)) AS is_forward"
    )
    bucket = pmod(xxhash64(lit(seed), "source", "is_forward"), lit(2 * n_nodes))
    sums = elements.selectExpr("*", "0D AS total", "0D AS squares")
    estimate = lit(0.0)
    start_bucket = 0
    n_searches = 0
    checkpoint = Checkpoint()
    while n_pairs and start_bucket < 2 * n_nodes:
        end_bucket = 2 * n_nodes if exact else max(2 * start_bucket, first_searches)
        searches = all_searches.filter(bucket.between(start_bucket, end_bucket - 1))
        start_bucket = end_bucket
        n_searches = n_searches + searches.count()
        sums = sum_contributions(
            sums.union(compute_shares(graph.links, searches, of_links))
        )

        sample_fraction = max(n_searches, 1) / (2 * n_nodes)
        scale = 1 / (sample_fraction * n_pairs)
        squared_deviations = greatest(
            col("squares") - col("total") ** 2 / max(n_searches, 1), lit(0.0)
        )
        estimate = col("total") * scale
        std_error = sqrt((1 - sample_fraction) * squared_deviations) * scale
        sums = checkpoint.save(
            sums,
            worst=F.max(
                _STANDARD_ERRORS * std_error - _ERROR_SHARE * estimate - _ERROR_FLOOR
            ),
            overall=F.sum(std_error - _RELATIVE_TOTAL_ERROR * estimate),
        )
        if all(excess is None or excess <= 0 for excess in checkpoint.metrics.values()):
            break
    scores = sums.select(
        *elements.columns, least(estimate, lit(1.0)).alias("betweenness")
    )
    return scores.withColumnsRenamed(
        {"node": "article_id", "src": "from_id", "dst": "to_id"}
    )


def link_betweenness(
    spark: SparkSession, data_dir: str, *, exact: bool = False, seed: int = 0
) -> DataFrame:
    """Compute the betweenness centrality of each article in the link graph."""
    return betweenness(LinkGraph.read(spark, data_dir), exact, seed=seed)


def link_route_shares(
    spark: SparkSession, data_dir: str, *, exact: bool = False, seed: int = 0
) -> DataFrame:
    """Compute the edge betweenness centrality of each link between articles."""
    return betweenness(LinkGraph.read(spark, data_dir), exact, seed=seed, of_links=True)
