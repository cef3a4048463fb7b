"""Frequent page sequence mining by prefix projection (Pei et al., ICDE 2001).

Each visit containing a sequence is stored as one row with the end position of its earliest match. The
match can be extended by any page viewed after that position. Candidates are limited to pages that form a
frequent sequence with the same prefix (Zaki, Machine Learning 2001). A visit's views are never collected
or joined to its matches, so even a very long bot visit costs only one row per candidate sequence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from sitemill.functions.times import minutes
from sitemill.operators.as_of import as_of_join
from sitemill.operators.joins import lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.plans.workspace import (
    Checkpoint,
    Journal,
    materialize,
    releases_working_tables,
    working_tables,
)
from sitemill.sources.tables import read_table
from sitemill.traffic.pages import page_views

_VISITOR_KEYS = ["site_id", "visitor_id"]
_VISIT_KEYS = [*_VISITOR_KEYS, "visit_no"]
# A sequence is keyed by its last page and `prefix`, the ID of the sequence without that last page.
_SEQUENCE_KEYS = ["site_id", "prefix", "page"]


def sessionize_views(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Assign each page view a `position` and `visit_no`, numbered per site and visitor."""
    views = materialize(page_views(requests))
    views = with_lags_and_running_totals(
        views,
        _VISITOR_KEYS,
        ["ts", "request_id"],
        previous={"left_at": "ts"},
        totals={"position": lit(1)},
    )
    is_new_visit = (col("ts") > col("left_at") + minutes(gap_minutes)).cast("int")
    sessionized = with_lags_and_running_totals(
        materialize(views),
        _VISITOR_KEYS,
        ["position"],
        totals={"visit_no": is_new_visit},
    )
    return sessionized.select(*_VISIT_KEYS, "position", "page")


@releases_working_tables
def mine_sequences(
    views: DataFrame, min_visitors: int = 3, one_in: int = 200
) -> DataFrame:
    """Return every frequent `page_sequence` within visits, allowing any length and any gaps.

    A sequence is frequent if at least `min_visitors`, and at least 1 / `one_in` of the site's visitors,
    have a visit that contains it.
    """
    views = materialize(views)
    relative_threshold = expr(
        f"(count(DISTINCT visitor_id) + {one_in - 1:d}) DIV {one_in:d}"
    )
    min_support = materialize(
        views.groupBy("site_id").agg(
            greatest(relative_threshold, lit(min_visitors)).alias("needed")
        )
    )
    page_stats = views.groupBy(*_VISIT_KEYS, "page").agg(
        F.min("position").alias("end"),
        F.max("position").alias("last"),
        count("*").alias("views"),
    )
    page_stats = materialize(page_stats)
    checkpoint = Checkpoint()
    results = Journal()
    repeat_views = materialize(
        lookup_join(
            views, page_stats.filter("views > 2"), [*_VISIT_KEYS, "page"], "left_semi"
        )
    )

    matches = page_stats.withColumn("prefix", lit(-1).cast("long"))
    prefixes = min_support.selectExpr(
        "site_id",
        "-1L AS prefix",
        "CAST(array() AS array<string>) AS page_sequence",
        "needed",
    )
    while True:
        counts = matches.groupBy(*_SEQUENCE_KEYS).agg(
            count("*").alias("visits"), count_distinct("visitor_id").alias("visitors")
        )
        frequent = lookup_join(counts, prefixes, ["site_id", "prefix"]).filter(
            "visitors >= needed"
        )
        sequence_columns = {
            "page_sequence": array_append("page_sequence", col("page")),
            "number": monotonically_increasing_id(),
        }
        frequent = results.append(
            frequent.withColumns(sequence_columns), sequences=count("*")
        )
        if not results.metrics["sequences"]:
            break
        frequent_matches = lookup_join(
            matches, frequent.select(*_SEQUENCE_KEYS, "number"), _SEQUENCE_KEYS
        )
        frequent_matches = checkpoint.save(
            frequent_matches, open_ends=count_if(isnull("end"))
        )
        if checkpoint.metrics["open_ends"]:
            frequent_matches = checkpoint.save(
                _resolve_match_ends(frequent_matches, repeat_views)
            )
        matches = _extend_matches(frequent_matches)
        prefixes = frequent.selectExpr(
            "site_id", "number AS prefix", "page_sequence", "needed"
        )
    return results.read().selectExpr(
        "site_id",
        "page_sequence",
        "size(page_sequence) AS sequence_length",
        "visits",
        "visitors",
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend matches by one page. `end` is null if it may fall between the page's first and last views."""
    prefix_matches = matches.selectExpr(
        *_VISIT_KEYS, "prefix", "number", "end AS after"
    )
    siblings = matches.select(*_VISIT_KEYS, "prefix", "page", "end", "last", "views")
    return (
        prefix_matches.join(siblings, [*_VISIT_KEYS, "prefix"])
        .filter("last > after")
        .withColumn(
            "end",
            expr("CASE WHEN `end` > after THEN `end` WHEN views = 2 THEN last END"),
        )
        .selectExpr(
            *_VISIT_KEYS, "number AS prefix", "page", "after", "end", "last", "views"
        )
    )


def _resolve_match_ends(matches: DataFrame, views: DataFrame) -> DataFrame:
    """Fill each null `end` with the page's next view `after` the prefix (as-of join on negated positions)."""
    join_key = struct(*_VISIT_KEYS, "page").alias("key")
    unresolved = (
        matches.filter(isnull("end"))
        .drop("end")
        .select("*", join_key, expr("-after - 1 AS asked_at"))
    )
    view_positions = views.select(
        join_key, expr("-position AS viewed_at"), col("position").alias("end")
    )
    resolved = as_of_join(
        unresolved, view_positions, "key", ("asked_at", "number"), ("viewed_at", "end")
    )
    return matches.dropna(subset="end").union(resolved.select(*matches.columns))


def frequent_page_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    min_visitors: int = 3,
    one_in: int = 200,
) -> DataFrame:
    """Find all page sequences that a site's visitors frequently view in order within a single visit."""
    with working_tables() as keep:
        views = sessionize_views(
            read_table(spark, data_dir, "edge_requests"), gap_minutes
        )
        return keep(mine_sequences(views, min_visitors, one_in))
