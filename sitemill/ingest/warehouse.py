"""A star schema of requests: a fact table that references its dimensions only by stable surrogate keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, least, lit, struct

from sitemill.functions.web import page_path
from sitemill.operators.joins import lookup_join, salted_lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.plans.batches import DAY_MINUTES, iter_pending_batches
from sitemill.plans.sizing import estimate_bucket_count
from sitemill.plans.workspace import (
    Checkpoint,
    materialize,
    resolve_output_folder,
    working_tables,
)
from sitemill.sources.logs import append_new
from sitemill.sources.store import Batch, Layout, StoredTable
from sitemill.sources.tables import read_tables

_MEASURES = ["request_id", "ts", "http_status", "bytes_sent"]


class Dimension:
    """A dimension table that assigns one surrogate `key` to each natural key (`identity`), including nulls.

    Surrogate keys increase in arrival order and are never changed or reused. Each update uses the highest
    key it reserves as its batch ID, so finding the next available key does not require a table scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        identity: Sequence[str],
        buckets: int,
    ):
        self.key, self.identity = key, list(identity)
        self.stored = StoredTable(spark, path, Layout.keyed(identity[0], buckets))

    def update(self, members: DataFrame, earliest: Sequence[str] = ()) -> None:
        """Upsert new or changed dimension members. Expects one row per natural key.

        Incoming attributes overwrite stored ones, except that `earliest` columns keep the minimum value.
        The update is therefore idempotent.
        """
        self.stored.create(members.withColumn(self.key, lit(0).cast("long")))
        attributes = members.drop(*self.identity).columns
        members = materialize(members)
        existing = self.stored.read(among=members.select(*self.identity))
        joined = lookup_join(
            members,
            existing.select(*self.identity, struct("*").alias("old")),
            self.identity,
            "left",
        )
        joined = joined.withColumns(
            {name: least(name, f"old.{name}") for name in earliest}
        )
        change_conditions = (
            ~col(name).eqNullSafe(col(f"old.{name}")) for name in attributes
        )
        changes = joined.filter(reduce(or_, change_conditions, isnull("old"))).select(
            *members.columns, f"old.{self.key}"
        )
        checkpoint = Checkpoint()
        changes = checkpoint.save(
            changes.withColumn("is_new", isnull(self.key)), changes=count("*")
        )
        if checkpoint.metrics["changes"]:
            key_offset = self.stored.highest_batch
            numbered = with_lags_and_running_totals(
                changes, ["is_new"], self.identity, totals={"number": lit(1)}
            )
            upserts = numbered.withColumn(
                self.key, coalesce(self.key, col("number") + key_offset)
            )
            max_reserved_key = key_offset + checkpoint.metrics["changes"]
            self.stored.merge(
                upserts.drop("is_new", "number"), self.identity, batch=max_reserved_key
            )


class RequestWarehouse:
    """The `facts` table, partitioned by day, and the `sites`, `pages` and `agents` dimensions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.sites = Dimension(spark, f"{path}/sites", "site_key", ["site_id"], 1)
        self.pages = Dimension(
            spark, f"{path}/pages", "page_key", ["page", "site_id"], buckets
        )
        self.agents = Dimension(spark, f"{path}/agents", "agent_key", ["user_agent"], 1)
        self._dimensions = self.sites, self.pages, self.agents
        self.facts = StoredTable(
            spark, f"{path}/facts", Layout(partition_by="request_day", sort_by=["ts"])
        )

    def load(self, requests: DataFrame, sites: DataFrame, batch: Batch) -> None:
        """Upsert the dimensions and append new requests to the fact table.

        Facts are committed last, which preserves referential integrity and makes an interrupted load
        safe to retry. They are committed only if each matches exactly one row in every dimension.
        """
        if self.facts.holds(batch):
            return
        with working_tables():
            page = page_path("uri").alias("page")
            requests = materialize(
                requests.select(*_MEASURES, "site_id", page, "user_agent").distinct()
            )
            site_attributes = sites.select("site_id", "host", "category")
            self.sites.update(
                requests.select("site_id")
                .distinct()
                .join(site_attributes, "site_id", "full")
            )
            pages = requests.groupBy("page", "site_id").agg(
                F.min("ts").alias("page_first_seen")
            )
            self.pages.update(pages, earliest=["page_first_seen"])
            self.agents.update(requests.select("user_agent").distinct())
            append_new(
                self.facts, self._checked_facts(requests), "request_id", "ts", batch
            )

    def read(self) -> DataFrame:
        """Return the fact table joined to all its dimensions."""
        joined = self.facts.read()
        for dimension in self._dimensions:
            members = dimension.stored.read().drop(
                *set(joined.columns) - {dimension.key}
            )
            joined = lookup_join(joined, members, dimension.key)
        return joined.select(
            *_MEASURES,
            "site_id",
            "host",
            "category",
            "page_key",
            "page",
            "page_first_seen",
            "agent_key",
            "user_agent",
        )

    def _checked_facts(self, requests: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys, validating that each request has one match per dimension."""
        facts = requests
        surrogate_keys = [dimension.key for dimension in self._dimensions]
        checkpoint = Checkpoint()
        for dimension in self._dimensions:
            members = dimension.stored.read(
                among=requests.select(*dimension.identity).distinct()
            )
            members = materialize(members.select(*dimension.identity, dimension.key))
            facts = salted_lookup_join(
                facts, members, dimension.identity, ["request_id"], "left"
            )
        count_metrics = {
            "facts": count("*"),
            **{key: count(key) for key in surrogate_keys},
        }
        facts = checkpoint.save(
            facts.select(*_MEASURES, *surrogate_keys), **count_metrics
        )
        expected_count = requests.count()
        if set(checkpoint.metrics.values()) != {expected_count}:
            raise ValueError(
                f"{expected_count} requests must each find one member of each dimension: {checkpoint.metrics}"
            )
        return facts


def request_star_schema_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    span_minutes: int = DAY_MINUTES,
) -> DataFrame:
    """Incrementally load requests into a star schema with stable site, page and user agent surrogate keys."""
    requests, sites = read_tables(spark, data_dir, "edge_requests", "sites")
    warehouse = RequestWarehouse(
        spark, resolve_output_folder(spark, output), estimate_bucket_count(requests)
    )
    for batch, batch_filter in iter_pending_batches(
        requests, "request_id", "logged_at", warehouse.facts, batches, span_minutes
    ):
        warehouse.load(requests.filter(batch_filter), sites, batch)
    if not warehouse.facts.exists:
        warehouse.load(requests, sites, "no requests")
    return warehouse.read()
