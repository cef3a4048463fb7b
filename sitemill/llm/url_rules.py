"""Match URLs to allow and block rules with a sort-merge range join, using only built-in Spark functions.

Reversing the host labels turns `a.example.net/en` into `net.example.a./en`, so all URLs under a domain
or path fall in one contiguous key range. One sweep over the sorted keys finds the rule hosts that match
a URL, and a second finds the longest matching rule path for each of those hosts. Rules are sorted together
with the URLs and never broadcast, so there is no limit on their number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from sitemill.operators.joins import salted_lookup_join
from sitemill.operators.ordered import with_slices
from sitemill.plans.sizing import get_shuffle_partitions
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_PUSH, _PROBE, _POP = 1, 0, -1
_SLICES_PER_TASK = 4


@releases_working_tables
def judge_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Return each row as a `page` struct with the `host` and `path` of its `url`, its `rule` and `verdict`.

    `rules` has columns `host`, `path` and `verdict`. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest rule takes precedence, then the one with the longer
    host, and `block` overrides `allow` for otherwise identical rules. Unmatched URLs get the `default` verdict.

    The host extends from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and
    the path from there to the next `?` or `#`. Neither is truncated, and both are empty if the URL is null
    or has no `://`. Rules with a null host or verdict are ignored, and a null path matches all paths.
    Duplicate rows are preserved, other columns pass through in `page`, and empty input gives empty output.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        struct("*").alias("page"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
    )
    rules = materialize(
        rules.dropna(subset=["host", "verdict"])
        .groupBy(
            _lowercase_host("host").alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    tld = substring_index("host", ".", -1)
    url = struct("host", "path")
    host_matches = find_matching_prefixes(
        parsed.select("host", "path")
        .distinct()
        .select(tld, concat(_reverse_host("host"), "path"), url),
        rules.select(tld, _reverse_host("host"), "host").distinct(),
    )
    rule_name = concat("host", "path")
    ranked_rule = struct(
        length(rule_name).alias("length"),
        length("host").alias("host_length"),
        rule_name.alias("name"),
        "verdict",
    )
    path_matches = find_matching_prefixes(
        host_matches.select(explode("stack"), "probe.path", "probe"),
        rules.select("host", "path", ranked_rule),
    )
    best_rules = path_matches.groupBy("probe.host", "probe.path").agg(
        F.max(element_at("stack", -1)).alias("rule")
    )
    parsed = parsed.withColumn("ticket", xxhash64(col("page").cast("string")))
    return salted_lookup_join(
        parsed, materialize(best_rules), ["host", "path"], ["ticket"], "left"
    ).select(
        "page",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def find_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `probe` that matches a prefix in its group, with a `stack` of matches from shortest to longest.

    Both inputs have three columns: a group, a key that is unique within the group, and the value to return.
    A prefix is pushed at the start of its key range and popped at the end. The sorted keys of a large
    group are split into slices that are swept independently, and a prefix is pushed again in every slice
    that its range overlaps.
    """
    probes = probes.toDF("group", "key", "probe")
    prefixes = prefixes.toDF("group", "key", "value")
    start = col("key").cast("binary")
    push_events = prefixes.withColumns({"at": start, "move": lit(_PUSH)})
    pop_events = prefixes.withColumns(
        {"at": concat(start, lit(_UPPER_BOUND_SENTINEL)), "move": lit(_POP)}
    )
    probe_events = probes.withColumns({"at": start, "move": lit(_PROBE)}).drop("key")
    checkpoint = Checkpoint()
    events = checkpoint.save(
        push_events.union(pop_events).unionByName(
            probe_events, allowMissingColumns=True
        ),
        n=count("*"),
    )
    slice_rows = (
        checkpoint.metrics["n"]
        // (_SLICES_PER_TASK * get_shuffle_partitions(events.sparkSession))
        + 1
    )
    events = with_slices(events, ["group"], ["at"], slice_rows)

    intervals = events.filter(col("move") != _PROBE).groupBy("group", "key", "value")
    interval_slices = intervals.agg(
        sequence(F.min("_slice"), F.max("_slice")).alias("slices")
    )
    push_events = interval_slices.select(
        "group",
        "value",
        start.alias("at"),
        lit(_PUSH).alias("move"),
        explode("slices").alias("_slice"),
    )
    bounds = materialize(
        push_events.union(
            events.filter(col("move") == _POP).select(*push_events.columns)
        )
    )

    window = Window.partitionBy("group", "_slice").orderBy("at", desc("move"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum("move").over(window).cast("int").alias("depth")
    max_depth = bounds.select(depth).agg(F.max("depth")).first()[0] or 1
    sweep_events = bounds.unionByName(
        events.filter(col("move") == _PROBE), allowMissingColumns=True
    )
    sweep_events = sweep_events.select("*", depth)
    push_conditions = [
        (col("move") == _PUSH) & (col("depth") == level + 1)
        for level in range(max_depth)
    ]
    stack_entries = [
        last(when(is_pushed, col("value")), ignorenulls=True).over(window)
        for is_pushed in push_conditions
    ]
    with_stack = sweep_events.withColumn(
        "stack", F.slice(array(*stack_entries), 1, col("depth"))
    )
    return with_stack.filter((col("move") == _PROBE) & (col("depth") > 0)).select(
        "probe", "stack"
    )


def _lowercase_host(host: Column | str) -> Column:
    return translate(host, _UPPER, _UPPER.lower())


def _reverse_host(host: str) -> Column:
    """Return the host's labels in reverse order, each followed by a dot."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
