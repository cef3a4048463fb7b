"""Summary statistics for JSON event properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, isnull

from sitemill.functions import json_values as json
from sitemill.plans.evaluation import with_computed
from sitemill.plans.sizing import repartition_if_small
from sitemill.sources.tables import read_table


def summarize_property(events: DataFrame, name: str) -> DataFrame:
    """Summarize an integer property by event type, counting events and `props` that aren't JSON objects."""
    parsed = with_computed(events, "members", json.parse_object_members("props"))
    return (
        with_computed(parsed, "number", json.as_long(json.get_member("members", name)))
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            count_if(isnull("members")).alias("unreadable"),
            count("number").alias("with_value"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
        )
    )


def event_property_summary(
    spark: SparkSession, data_dir: str, *, name: str = "k"
) -> DataFrame:
    """Summarize an integer JSON property by event type and count events with unparseable JSON."""
    return summarize_property(
        repartition_if_small(read_table(spark, data_dir, "events")), name
    )
