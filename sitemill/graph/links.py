"""Link graph representation shared by all algorithms in this package."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sitemill.operators.joins import lookup_join, salted_lookup_join
from sitemill.plans.workspace import materialize
from sitemill.sources.tables import read_tables


@dataclass(frozen=True)
class LinkGraph:
    """Directed graph of `nodes` (`node`) and `links` (`src`, `dst`), with no duplicate links or self-loops."""

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, articles: DataFrame, article_links: DataFrame) -> "LinkGraph":
        """Build the graph, dropping duplicate links, self-loops and links with unknown article ids."""
        nodes = articles.select(col("article_id").alias("node"))
        links = (
            article_links.select("from_id", "to_id")
            .toDF("src", "dst")
            .filter("src != dst")
        )
        links = salted_lookup_join(
            links, nodes.toDF("dst"), ["dst"], ["src"], "left_semi"
        )
        return cls(
            nodes,
            materialize(
                lookup_join(links, nodes.toDF("src"), "src", "left_semi").distinct()
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LinkGraph":
        return cls.of(*read_tables(spark, data_dir, "articles", "article_links"))

    def neighbours(self) -> DataFrame:
        """Return the undirected edges, with each pair of neighbours listed once per direction."""
        return symmetrize_links(self.links).distinct()

    def degrees(self) -> DataFrame:
        """Return the `in_degree` and `out_degree` of every `node`."""
        endpoints = self.links.selectExpr(
            "stack(2, dst, 1, 0, src, 0, 1) AS (node, incoming, outgoing)"
        )
        return (
            endpoints.union(self.nodes.selectExpr("node", "0", "0"))
            .groupBy("node")
            .agg(
                F.sum("incoming").alias("in_degree"),
                F.sum("outgoing").alias("out_degree"),
            )
        )


def symmetrize_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def with_endpoint_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` from a (node, label) table. Joins are salted to handle skew from hubs."""
    links = salted_lookup_join(links, labels.toDF("src", "src_label"), ["src"], ["dst"])
    return salted_lookup_join(links, labels.toDF("dst", "dst_label"), ["dst"], ["src"])


def assign_group_representatives(labels: DataFrame, prefix: str) -> DataFrame:
    """Group nodes by `label` and return each article with its group's minimum id and size."""
    aggregates = {f"{prefix}_id": F.min("node"), f"{prefix}_size": count("*")}
    groups = materialize(
        labels.groupBy("label").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return salted_lookup_join(labels, groups, ["label"], ["node"]).selectExpr(
        "node AS article_id", *aggregates
    )
