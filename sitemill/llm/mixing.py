"""Mix sources to target weights by pivotal sampling (dependent rounding), using built-in Spark functions.

A source's target sets the sampling rate of its documents, e.g. 1.4 copies each. Fractional copies are
rounded pairwise (Deville and Tillé, Biometrika 1998; Srinivasan, FOCS 2001): two documents pool their
expected word counts, and one of them is rounded fully up or down. Each step preserves both the total
and each document's expected value, so sampling is unbiased and a source deviates from its target by
less than the size of its last undecided document.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sitemill.llm.documents import document_key, keyed_rows, text_or_empty
from sitemill.operators.joins import lookup_join, salted_lookup_join
from sitemill.operators.ordered import with_lags_and_running_totals
from sitemill.plans.workspace import Checkpoint, materialize, releases_working_tables

_WORD = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources_df = documents.select(
        "source", isnull("source").alias("is_null"), lit(0).alias("everything")
    )
    ranked_df = with_lags_and_running_totals(
        materialize(sources_df.distinct()),
        ["everything"],
        ["is_null", "source"],
        totals={"place": lit(1)},
    )
    return ranked_df.select(
        "source",
        lit(list(weight_cycle))[(col("place") - 1) % len(weight_cycle)].alias("weight"),
    )


@releases_working_tables
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `budget` times the corpus word count is allocated to sources by `weights` (rows of `source` and `weight`).
    Each source is capped at `max_copies` times its own word count, and the excess goes to the other sources.
    Returns each document's `key`, `doc_id`, `source`, `size` in words, its source's `source_size` and
    `target`, its `copies` and the sampled word count `taken`. The result depends on `seed` and the data,
    but not on row order or partitioning. Each node of the reduction tree handles about `fan_in` documents.

    A null source is treated as a regular source, and sources without a positive weight are not sampled.
    Multiple weights for a source are summed. Text is never truncated; null or blank text has size 0 and its
    fractional copy is rounded down. Rows with the same id, text and source form one document, whose words
    are counted once per row. Other columns are ignored. Empty input yields empty output.
    """
    word_count = regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size")
    doc_sizes = documents.select(document_key("source"), "source", word_count).groupBy(
        "key", "source", "size"
    )
    doc_sizes = materialize(doc_sizes.agg(F.sum("size").alias("words")))

    totals_df = doc_sizes.groupBy("source").agg(
        F.sum("words").alias("source_size"), count("*").alias("members")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = lookup_join(totals_df, weights, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    checkpoint = Checkpoint()
    sources_df = checkpoint.save(
        weighted_df, words=F.sum("source_size"), members=F.max("members")
    )
    sources_df = _with_targets(
        sources_df, budget * (checkpoint.metrics["words"] or 0), max_copies
    )

    sampling_rate = zeroifnull(try_divide("target", "source_size"))
    rates_df = materialize(
        salted_lookup_join(doc_sizes, sources_df, ["source"], ["key"]).withColumn(
            "rate", sampling_rate
        )
    )
    rounded_up_df = _sample_fractional_copies(
        rates_df, checkpoint.metrics["members"] or 0, seed, fan_in
    ).withColumn("extra", lit(1))
    copies = floor("rate") + zeroifnull("extra")
    return rates_df.join(rounded_up_df, "key", "left").select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("words")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate rows according to a `plan_mix` result, adding or overwriting a 1-based `copy_no` column."""
    selected_df = keyed_rows(documents, "source").join(
        plan_df.select("key", "copies").filter("copies > 0"), "key"
    )
    copies_df = selected_df.select(
        "document", explode(sequence(lit(1), "copies")).alias("copy_no")
    )
    numbered_document = col("document").withField("copy_no", col("copy_no"))
    return copies_df.select(numbered_document.alias("row")).select("row.*")


def _with_targets(
    sources_df: DataFrame, word_budget: float, max_copies: int
) -> DataFrame:
    """Set `target` by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    capacity = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        capped_words, uncapped_weight = sources_df.agg(
            zeroifnull(F.sum(when(is_capped, capacity))),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", least(capacity, col("weight") * words_per_weight)
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _sample_fractional_copies(
    rates_df: DataFrame, max_docs_per_source: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the `key` of each document whose fractional copy is rounded up.

    Documents are hash-partitioned across the leaves of a per-source reduction tree. Each node runs
    pivotal sampling over its candidates in order and passes the remaining undecided one to its parent.
    """
    expected_words = (col("rate") - floor("rate")) * col("words")
    leaf_id = pmod(xxhash64(lit(seed), "key"), ceil(col("members") / fan_in))
    candidates_df = rates_df.select(
        "source", leaf_id.alias("node"), "key", "words", expected_words.alias("due")
    ).filter("due > 0")
    selected_dfs = []
    while not selected_dfs or fan_in ** len(selected_dfs) < max_docs_per_source:
        candidate = struct(
            "key",
            "words",
            "due",
            _deterministic_uniform(seed, len(selected_dfs)).alias("luck"),
        )
        nodes_df = candidates_df.groupBy("source", "node").agg(
            sort_array(collect_list(candidate)).alias("queue")
        )
        initial_state = expr(
            "named_struct('winners', slice(queue.key, 1, 0), 'holder', queue[0])"
        )
        final_state = aggregate(
            F.slice("queue", 2, size("queue")), initial_state, _pivotal_sampling_step
        )
        nodes_df = materialize(
            nodes_df.select("source", "node", final_state.alias("outcome"))
        )
        selected_dfs.append(nodes_df.select(explode("outcome.winners").alias("key")))
        candidates_df = nodes_df.selectExpr(
            "source", f"node DIV {fan_in} AS node", "outcome.holder.*"
        )
    root_selected_df = candidates_df.filter(
        _deterministic_uniform(seed, len(selected_dfs)) * col("words") < col("due")
    )
    return reduce(DataFrame.union, selected_dfs, root_selected_df.select("key"))


def _pivotal_sampling_step(state: Column, challenger: Column) -> Column:
    """Transfer expected words between two documents so that one is rounded fully up or down."""
    pivot = state["holder"]
    total_expected = pivot["due"] + challenger["due"]

    def max_gain(candidate: Column) -> Column:
        return least(candidate["words"], total_expected) - candidate["due"]

    def transfer(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = struct(
            array_append(state["winners"], recipient["key"]).alias("winners"),
            donor.withField("due", total_expected - recipient["words"]).alias("holder"),
        )
        donor_rounded_down = state.withField(
            "holder", recipient.withField("due", total_expected)
        )
        return when(
            total_expected >= recipient["words"], recipient_rounded_up
        ).otherwise(donor_rounded_down)

    pivot_is_recipient = challenger["luck"] * (
        max_gain(pivot) + max_gain(challenger)
    ) < max_gain(challenger)
    return when(pivot_is_recipient, transfer(pivot, challenger)).otherwise(
        transfer(challenger, pivot)
    )


def _deterministic_uniform(seed: int, level: int) -> Column:
    """Return a uniform value in [0, 1) per document that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), lit(level), "key"), 11) / float(2**53)
