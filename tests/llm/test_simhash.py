import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sitemill.llm import contraction
from sitemill.llm.simhash import (
    close_pairs,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, random_text, tokens
from tests.tables import make_df


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = tokens(text)
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_groups(rows):
    """Yield each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_fingerprint(text) for _, text, *_ in rows]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    for row, fp in zip(rows, fingerprints):
        ids = [
            other[0]
            for other, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp] and other[0] is not None
        ]
        yield row[0], fp, min(ids, default=None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = random_text(rng, 400).split()
    edited_rows = []
    for doc_id in range(60):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        edited_rows.append((doc_id, " ".join(words)))
    return EDGE_CASE_DOCUMENTS + edited_rows


@pytest.mark.parametrize("radius", range(4))
def test_some_mask_excludes_all_differing_bits_at_both_levels(radius):
    for fixed_mask in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("bucket_size", [16, 64])
def test_finds_all_close_pairs_in_skewed_buckets(spark, bucket_size):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (
        [1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))]
        for _ in range(900)
    )
    fingerprints = {base_fingerprint ^ sum(bits) for bits in bit_flips}
    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 2
    ]
    df = make_df(spark, "fingerprint bigint", [(signed(fp),) for fp in fingerprints])
    assert_rows(close_pairs(df, 2, bucket_size), expected)


@pytest.mark.parametrize("links_per_block", [10, 500_000])
def test_groups_match_brute_force_reference(spark, rows, monkeypatch, links_per_block):
    monkeypatch.setattr(contraction, "_LINKS_PER_BLOCK", links_per_block)
    expected = [
        (doc_id, signed(fp), component_id)
        for doc_id, fp, component_id in reference_groups(rows)
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows))
    assert_rows(groups_df.select("doc_id", "fingerprint", "component_id"), expected)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


def test_deduplication_keeps_exactly_one_full_row_per_group(spark):
    df = make_documents_df(spark, [row for row in EDGE_CASE_DOCUMENTS if row[0] != -6])
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_rows(
        deduped_df.select("doc_id"),
        [(i,) for i in (-3, None, None, -4, -5, -5, -7, -(2**63), 2**63 - 1)],
    )


@pytest.mark.parametrize(
    ("deliveries", "broadcast_up_to", "shuffles"),
    [(1, "10m", 0), (2, "10m", 1), (1, "-1", 2), (2, "-1", 2)],
)
def test_deduplication_shuffles_each_join_side_at_most_once(
    spark, configure, deliveries, broadcast_up_to, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    unique_rows = [
        (1, "the same four words"),
        (None, "a text without an id"),
        (2, "something else entirely"),
    ]
    duplicate_rows = [(2, "The same four WORDS"), (None, "the same four words")]
    deduped_df = drop_near_duplicates(
        make_df(
            spark,
            "doc_id bigint, text string",
            (unique_rows + duplicate_rows) * deliveries,
        )
    )
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == shuffles
    )
    assert_rows(deduped_df, unique_rows)
