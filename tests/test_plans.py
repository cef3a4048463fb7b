"""Tests for physical plan properties that determine how the jobs scale."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    lit,
    row_number,
    spark_partition_id,
)

from sitemill.catalog import JOBS
from sitemill.operators.joins import salted_lookup_join, with_group_totals
from sitemill.operators.ordered import SLICE_ROWS_SETTING, with_lags_and_running_totals
from sitemill.operators.terms import tf_idf
from sitemill.plans import sizing
from sitemill.plans.workspace import (
    Checkpoint,
    materialize,
    get_checkpoint_folder,
    working_tables,
)
from sitemill.sales.orders import flatten_orders
from sitemill.search.spelling import suggest_spellings
from sitemill.sources.store import Layout, StoredTable
from sitemill.sources.tables import read_table
from sitemill.text.ngrams import count_ngrams, find_collocations

# Lower the thresholds so Spark plans a few megabytes the way it would plan terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def final_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def max_rows_per_task(numbered_df) -> int:
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("number") > 0)
    )
    return max(row_count for _, row_count in partition_counts_df.collect())


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    configure(LARGE_DATA_CONF)
    return spark.range(0, 300_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS k", "xxhash64(id) AS v"
    )


def test_group_totals_use_skew_join(skewed):
    assert "skew=true" in final_plan(with_group_totals(skewed, ["k"], rows=count("*")))


def test_salted_lookup_join_splits_hot_key_without_aqe(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = salted_lookup_join(
        skewed,
        spark.range(5000).selectExpr("int(id) AS k", "1 AS number"),
        ["k"],
        ["v"],
    )
    assert joined_df.count() == 300_000 and max_rows_per_task(joined_df) < 40_000


def test_write_parallelism_exceeds_bucket_count_without_aqe(
    spark, skewed, configure, output
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        len(
            StoredTable(spark, output, Layout.keyed("v", 2))
            .overwrite(skewed)
            .read()
            .inputFiles()
        )
        > 16
    )


@pytest.mark.parametrize("largest_broadcast", [2**20, 0])
def test_window_over_hot_key_is_split_across_tasks(
    skewed, configure, monkeypatch, largest_broadcast
):
    configure({SLICE_ROWS_SETTING: "1000"})
    monkeypatch.setattr(sizing, "_LARGEST_BROADCAST", largest_broadcast)
    numbered_df = with_lags_and_running_totals(
        skewed, ["k"], ["v"], totals={"number": lit(1)}
    )
    assert ("BroadcastHashJoin" if largest_broadcast else "skew=true") in final_plan(
        numbered_df
    )
    baseline_df = skewed.withColumn(
        "number", row_number().over(Window.partitionBy("k").orderBy("v"))
    )
    assert max_rows_per_task(numbered_df) < 30_000 < max_rows_per_task(baseline_df)


def test_flatten_orders_uses_skew_join_for_large_order(spark, skewed):
    orders_df = spark.range(6000).selectExpr(
        "id AS o_orderkey", "id AS o_custkey", "id AS o_orderdate"
    )
    line_items_df = skewed.selectExpr(
        "k AS l_orderkey",
        "1 AS l_linenumber",
        "v AS l_partkey",
        "1D AS l_quantity",
        "1D AS l_extendedprice",
    )
    assert "skew=true" in final_plan(flatten_orders(orders_df, line_items_df))


def test_skewed_bucket_is_written_by_multiple_tasks(spark, skewed, output):
    hot_key_df = (
        StoredTable(spark, output, Layout.keyed("k", 8)).overwrite(skewed).find(0)
    )
    assert hot_key_df.select(input_file_name()).distinct().count() > 4


@pytest.mark.parametrize(
    "name",
    ["top_orders_per_customer", "stratified_request_sample", "host_term_vectors"],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_data, name):
    plan_lines = final_plan(JOBS[name](spark, sample_data)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_filters_and_projections_are_pushed_down(spark, sample_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(JOBS["large_quantity_lines"](spark, sample_data))
    assert "GreaterThanOrEqual(l_quantity,45.0)" in plan and "l_shipdate" not in plan
    plan = final_plan(JOBS["customer_year_sets"](spark, sample_data))
    assert (
        "GreaterThanOrEqual(o_orderdate,1995-01-01T00:00)" in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "statistic",
    [count_ngrams, find_collocations, lambda df: tf_idf(df, "doc_id", "text")],
)
def test_text_is_tokenized_once_for_counts_and_totals(spark, sample_data, statistic):
    execution = statistic(
        read_table(spark, sample_data, "documents")
    )._jdf.queryExecution()
    execution.toRdd().count()
    assert (
        execution.executedPlan().executedPlan().toString().count("regexp_extract_all")
        == 1
    )


def test_spelling_joins_on_gap_key_are_not_broadcast(spark):
    articles_df = spark.range(5_000).selectExpr("concat('word', id) AS body")
    searches_df = spark.range(100).selectExpr(
        "id AS search_id", "concat('ward', id) AS query_text"
    )
    plan_lines = final_plan(suggest_spellings(searches_df, articles_df)).splitlines()
    joins = [line for line in plan_lines if "Join [gap" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(10**6)
    large_df = spark.range(10**13)
    assert (
        sizing.repartition_if_small(small_df) is not small_df
        and sizing.repartition_if_small(large_df) is large_df
    )
    assert sizing.estimate_bucket_count(large_df) > 1000 * sizing.estimate_bucket_count(
        small_df
    )


def test_checkpoint_uses_shared_folder_and_replaces_previous_checkpoint(spark):
    checkpoint = Checkpoint()
    first_df = checkpoint.save(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert first_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert checkpoint.save(first_df.filter("id > 0"), total=F.sum("id")).count() == 2
    assert checkpoint.metrics == {"total": 3} and not first_file.exists()


def test_only_unreferenced_working_tables_are_deleted_on_exit(spark):
    with working_tables() as keep:
        tables = [materialize(spark.range(3)) for _ in range(3)]
        files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
        result_df = keep(
            tables[0].filter(col("id") == tables[1].agg(F.max("id")).scalar())
        )
    assert [file.exists() for file in files] == [
        True,
        True,
        False,
    ] and result_df.collect() == [(2,)]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
