"""Top search phrases in one-hour sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, to_date, window

from sitemill.operators.joins import lookup_join
from sitemill.operators.ranking import top_per_group
from sitemill.plans.workspace import resolve_output_folder
from sitemill.search.query_log import extract_search_phrases
from sitemill.sources.logs import list_distinct_hours, read_hours
from sitemill.sources.store import StoredTable
from sitemill.streaming.days import BY_DAY, append_first_seen_records
from sitemill.streaming.runner import read_arrivals, read_result, run_stream

_TOP_K = 5
_MIN_SEARCHES = 2
_RANKING_SCHEMA = (
    "window_start timestamp_ntz, place int, phrase string, search_count bigint"
)


def assign_sliding_windows(searches: DataFrame) -> DataFrame:
    """Emit each search's phrase once for each of the four sliding windows that contain it."""
    start = window("ts", "1 hour", "15 minutes")["start"]
    windowed = searches.select(start.alias("window_start"), "phrase")
    return windowed.withColumn("day", to_date("window_start"))


def rank_phrases(windowed: DataFrame) -> DataFrame:
    counts = windowed.groupBy("day", "window_start", "phrase").agg(
        count("*").alias("search_count")
    )
    frequent_phrases = counts.filter(col("search_count") >= _MIN_SEARCHES)
    return top_per_group(
        frequent_phrases, ["window_start"], [desc("search_count"), "phrase"], _TOP_K
    )


def update_ranking(searches: DataFrame, output: str, batch: int) -> None:
    """Append a batch's new searches and recompute the rankings of the affected windows."""
    spark = searches.sparkSession
    log_path = f"{output}/searches"
    new_searches = append_first_seen_records(
        extract_search_phrases(searches, "ts"), log_path, "search_id", "ts", batch
    )
    affected_windows = (
        assign_sliding_windows(new_searches).select("day", "window_start").distinct()
    )
    ranking_table = StoredTable(spark, f"{output}/ranking", BY_DAY)
    days = ranking_table.partitions_of(affected_windows)
    candidates = assign_sliding_windows(
        read_hours(
            StoredTable(spark, log_path),
            "ts",
            list_distinct_hours(new_searches, "ts"),
            margin_minutes=60,
        )
    )
    ranked = rank_phrases(
        lookup_join(candidates, affected_windows, "window_start", "left_semi")
    )
    unchanged = lookup_join(
        ranking_table.create(ranked).read(days),
        affected_windows,
        "window_start",
        "left_anti",
    )
    ranking_table.overwrite(unchanged.unionByName(ranked), days, batch)


def stream_trending_queries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track the top five search phrases in one-hour windows that slide every 15 minutes."""
    output = resolve_output_folder(spark, output)
    searches = read_arrivals(spark, data_dir, "searches", files_per_batch)
    run_stream(searches, output, update_ranking, follow)
    return read_result(spark, f"{output}/ranking", _RANKING_SCHEMA)
