"""Ingest JSON beacons sent by browsers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from sitemill.functions import json_values as json
from sitemill.ingest.quarantine import store_with_quarantine
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.evaluation import with_computed
from sitemill.plans.workspace import resolve_output_folder
from sitemill.sources.tables import read_table


def parse_beacons(beacons: DataFrame) -> DataFrame:
    """Parse `payload` into typed columns and add `is_valid`. Missing or mistyped fields are null."""
    timing = json.as_members(json.get_member("members", "timing"))
    return with_computed(
        beacons, "members", json.parse_object_members("payload")
    ).select(
        *beacons.columns,
        col("members").isNotNull().alias("is_valid"),
        json.as_string(json.get_member("members", "kind")).alias("kind"),
        json.as_string(json.get_member("members", "page")).alias("page"),
        json.as_long(json.get_member(timing, "load_ms")).alias("load_ms"),
        json.as_strings(json.get_member("members", "tags")).alias("tags"),
    )


def profile_payload_fields(beacons: DataFrame) -> DataFrame:
    """Return the beacon count and first and last seen times for each top-level field and JSON type."""
    deduplicated = deduplicate_records(beacons, "beacon_id", "received_at", "payload")
    return (
        with_computed(deduplicated, "members", json.parse_object_members("payload"))
        .select("received_at", inline(json.member_types("members")))
        .groupBy("member_name", "json_type")
        .agg(
            count("*").alias("beacon_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def beacon_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw JSON beacons into a typed table partitioned by day, and quarantine invalid records."""
    return store_with_quarantine(
        parse_beacons(read_table(spark, data_dir, "beacons").distinct()),
        resolve_output_folder(spark, output),
        is_good=col("is_valid"),
        raw="payload",
        quarantined=["beacon_id", "received_at", "site_id", "visitor_id", "is_valid"],
        day_of="received_at",
    )


def beacon_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types found in beacon payloads to detect schema drift."""
    return profile_payload_fields(read_table(spark, data_dir, "beacons"))
