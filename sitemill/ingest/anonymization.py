"""Request log export with k-anonymity for IP addresses (Sweeney, 2002).

Addresses are generalized only as far as their group requires. Prefix lengths are chosen from the distinct
visitors per day, site and /24 subnet, so a bot counts once and the requests are joined only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    format_string,
    isnotnull,
    isnull,
    lit,
    shiftright,
    to_date,
    when,
)

from sitemill.functions.web import ipv4_number
from sitemill.operators.joins import lookup_join, salted_lookup_join
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.sizing import repartition_for_write
from sitemill.plans.workspace import (
    Journal,
    materialize,
    resolve_output_folder,
    releases_working_tables,
)
from sitemill.sources.files import Location
from sitemill.sources.tables import read_table

_PREFIX_BITS = (24, 16, 8, 0)
_SUBNET_KEYS = ["request_day", "site_id", "subnet"]
_GROUP_KEYS = ["request_day", "site_id", "network"]
_PUBLISHED_COLUMNS = ["http_method", "http_status", "latency_ms"]


@releases_working_tables
def generalize_addresses(requests: DataFrame, min_visitors: int = 5) -> DataFrame:
    """Deduplicate requests and assign each the most specific `network` with at least `min_visitors` visitors.

    Requests assigned to a longer prefix don't count towards a shorter one. `network` and `group_visitors`
    are null when the remaining requests for a day and site have too few visitors even at /0.
    """
    subnet = shiftright(ipv4_number("client_ip"), 8).alias("subnet")
    day = to_date("ts").alias("request_day")
    requests = materialize(
        deduplicate_records(
            requests,
            "request_id",
            day,
            "site_id",
            subnet,
            "visitor_id",
            *_PUBLISHED_COLUMNS,
        )
    )
    pending = materialize(requests.select(*_SUBNET_KEYS, "visitor_id").distinct())
    assignments = Journal()
    for prefix_length in _PREFIX_BITS:
        with_network = pending.select(
            *_SUBNET_KEYS, "visitor_id", _network_prefix(prefix_length)
        )
        groups = (
            with_network.dropna(subset="network")
            .groupBy(*_GROUP_KEYS)
            .agg(count_distinct("visitor_id").alias("group_visitors"))
        )
        eligible_groups = groups.filter(col("group_visitors") >= min_visitors)
        pending = assignments.append(
            lookup_join(with_network, eligible_groups, _GROUP_KEYS, "left")
        ).filter(isnull("group_visitors"))
    network_lookup = materialize(
        assignments.read().dropna(subset="group_visitors").drop("visitor_id").distinct()
    )
    return materialize(
        salted_lookup_join(
            requests, network_lookup, _SUBNET_KEYS, ["request_id"], "left"
        ).drop("subnet")
    )


def publish(generalized: DataFrame, path: str, min_visitors: int = 5) -> None:
    """Revalidate group sizes, then export unsuppressed requests without identifiers, partitioned by day.

    Each file is sorted by the published columns so that row order leaks nothing about time or visitor.
    """
    released = generalized.dropna(subset="network")
    groups = released.groupBy(*_GROUP_KEYS).agg(
        count_distinct("visitor_id").alias("visitors")
    )
    if undersized_count := groups.filter(col("visitors") < min_visitors).count():
        raise ValueError(
            f"{undersized_count} groups have fewer than {min_visitors} visitors; nothing was published"
        )
    export_df = repartition_for_write(
        released.select(*_GROUP_KEYS, *_PUBLISHED_COLUMNS), "request_day"
    )
    with Location(generalized.sparkSession, path).published() as staging_path:
        export_df.sortWithinPartitions(*export_df.columns).write.parquet(
            staging_path, partitionBy="request_day"
        )


def _network_prefix(prefix_length: int) -> Column:
    """Truncate `subnet` to `prefix_length` bits in CIDR notation. Non-IPv4 addresses match only 0.0.0.0/0."""
    octets = [
        shiftright("subnet", 16 - offset) % 256 if offset < prefix_length else lit(0)
        for offset in (0, 8, 16)
    ]
    cidr = format_string(f"%d.%d.%d.0/{prefix_length}", *octets)
    return (when(isnotnull("subnet"), cidr) if prefix_length else cidr).alias("network")


def request_anonymized_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_visitors: int = 5,
) -> DataFrame:
    """Publish the request log without identifiers, generalizing IP addresses until each group is k-anonymous.

    Returns the anonymization outcome for each request, which is not included in the export.
    """
    generalized = generalize_addresses(
        read_table(spark, data_dir, "edge_requests"), min_visitors
    )
    publish(generalized, resolve_output_folder(spark, output), min_visitors)
    return generalized.selectExpr(
        "request_id",
        "request_day",
        "site_id",
        "network IS NOT NULL AS is_released",
        "network",
        "group_visitors",
    )
