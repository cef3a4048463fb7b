import random
from collections import defaultdict
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql.functions import lit, xxhash64
from sitemill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, tokens
from tests.tables import make_df


def weights(spark, *rows):
    return make_df(spark, "source string, weight double", list(rows))


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    docs_df = make_documents_df(spark, [(1, "x", source) for source in sources * 2])
    assert_rows(assign_cyclic_weights(docs_df, (1, 2, 3)), zip(sources, [1, 2, 3] * 3))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 130, "large": 800, "unweighted": 60, "wordless": 0}
    docs_df = make_documents_df(
        spark,
        [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())],
    )
    weights_df = weights(
        spark,
        ("tiny", 1),
        ("small", 1),
        ("large", 0.5),
        ("large", 0.5),
        ("wordless", 1),
    )
    targets = {
        "tiny": 30.0,
        "small": 390.0,
        "large": 580.0,
        "unweighted": 0.0,
        "wordless": 0.0,
    }
    assert_rows(
        plan_mix(docs_df, weights_df).select("source", "target"), targets.items()
    )


def test_multilevel_sampling_is_unbiased_deterministic_and_within_one_document_of_target(
    spark,
):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 40]), "abca"[i % 4]) for i in range(8_000)]
    docs_df = make_documents_df(spark, rows)
    weights_df = weights(spark, ("a", 1), ("b", 2), ("c", 4))
    plan_rows = plan_mix(docs_df, weights_df, fan_in=8).drop("key").collect()
    sampled_by_target = defaultdict(list)
    copies_by_rate_and_size = defaultdict(list)
    for row in plan_rows:
        sampled_by_target[row.target].append(row.taken)
        copies_by_rate_and_size[row.target / row.source_size, row.size].append(
            row.copies
        )
    assert all(
        abs(sum(sampled_sizes) - target) < 40
        for target, sampled_sizes in sampled_by_target.items()
    )
    for (rate, _), copies in copies_by_rate_and_size.items():
        assert set(copies) == {int(rate), int(rate) + 1}
        assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.05)
    assert_rows(
        plan_mix(docs_df.orderBy("text").repartition(5), weights_df, fan_in=8).drop(
            "key"
        ),
        plan_rows,
    )


def test_edge_case_rows_are_sized_and_replicated_intact(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), budget=5.0)
    sizes = [
        (doc_id, len(tokens(text))) for doc_id, text, _ in set(EDGE_CASE_DOCUMENTS)
    ]
    assert_rows(plan_df.select("doc_id", "size"), sizes)
    assert plan_df.groupBy().sum("taken").first()[0] == 3 * sum(
        len(tokens(row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert_rows(
        mixed_df,
        [(*row, copy_no) for row in docs_df.collect() for copy_no in (1, 2, 3)],
    )


def reference_targets(sizes):
    source_weights = {
        source: index % 3 + 1 for index, source in enumerate(sorted(sizes))
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in source_weights.items()
            if source not in capped_targets
        }
        scale = Fraction(
            sizes.total() - sum(capped_targets.values()), sum(uncapped_weights.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_rounding_matches_sequential_pivotal_sampling_with_same_random_draws(spark):
    docs_df = make_documents_df(
        spark, [(i, "w " * (1 + i * 7 % 23), "a") for i in range(100)]
    )
    hash_cols = [xxhash64(lit(0), lit(level), "key") for level in (0, 1)]
    plan = plan_mix(docs_df, weights(spark, ("a", 1)), budget=0.375)
    plan = sorted(plan.select("doc_id", "size", "copies", *hash_cols).collect())
    _, sizes, copies, *hashes_by_level = zip(*plan)
    pair_draws, final_draws = (
        [value % 2**64 / 2**64 for value in hashes] for hashes in hashes_by_level
    )
    allocations, pivot = [0.375 * size for size in sizes], 0
    for candidate in range(1, 100):
        gain, loss = (
            min(sizes[a] - allocations[a], allocations[b])
            for a, b in ((pivot, candidate), (candidate, pivot))
        )
        pivot_gains = pair_draws[candidate] * (gain + loss) < loss
        recipient, donor, transfer = (
            (pivot, candidate, gain) if pivot_gains else (candidate, pivot, loss)
        )
        allocations[recipient] += transfer
        allocations[donor] -= transfer
        pivot = donor if allocations[recipient] == sizes[recipient] else recipient
    assert copies == tuple(
        int(draw * size < allocation)
        for draw, size, allocation in zip(final_draws, sizes, allocations)
    )
