"""Page load time metrics from browser beacons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sitemill.ingest.beacons import parse_beacons
from sitemill.operators.joins import lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.workspace import materialize
from sitemill.sources.tables import read_table

_PERCENTILES = (50, 75, 95)


def measure_load_times(parsed_beacons: DataFrame, slow_ms: int = 2500) -> DataFrame:
    """Compute exact nearest-rank percentiles of `load_ms` and the share of slow loads for each site.

    Percentiles come from cumulative counts over distinct load times, which avoids collecting
    all of a site's values in one task.
    """
    loads = deduplicate_records(
        parsed_beacons.filter(col("load_ms") >= 0), "beacon_id", "site_id", "load_ms"
    )
    counts = materialize(loads.groupBy("site_id", "load_ms").count())
    ranked = with_lags_and_running_totals(
        counts, ["site_id"], ["load_ms"], totals={"rank": col("count")}
    )
    totals = counts.groupBy("site_id").agg(F.sum("count").alias("loads"))
    percentiles = (
        F.min(when(col("rank") * 100 >= col("loads") * p, col("load_ms"))).alias(
            f"p{p}_ms"
        )
        for p in _PERCENTILES
    )
    slow_loads = F.sum(when(col("load_ms") > slow_ms, col("count")).otherwise(0))
    per_site = lookup_join(ranked, totals, "site_id").groupBy("site_id", "loads")
    return per_site.agg(*percentiles, (slow_loads / col("loads")).alias("slow_share"))


def site_page_speed(
    spark: SparkSession, data_dir: str, *, slow_ms: int = 2500
) -> DataFrame:
    """Report browser-measured page load times for each site."""
    return measure_load_times(
        parse_beacons(read_table(spark, data_dir, "beacons")), slow_ms
    )
