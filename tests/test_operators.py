import random
from itertools import accumulate, combinations, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit

from sitemill.operators.as_of import as_of_join
from sitemill.operators.chains import resolve_chains
from sitemill.operators.joins import lookup_join, with_group_totals, with_match_flag
from sitemill.operators.ordered import (
    SLICE_ROWS_SETTING,
    with_lags_and_running_totals,
    with_slices,
)
from sitemill.operators.pairs import tiled_self_join
from sitemill.operators.ranges import join_narrowest_range
from sitemill.operators.ranking import top_per_group
from sitemill.operators.sorting import check_order, check_same_rows
from tests.comparison import assert_rows
from tests.tables import arrow_table, make_df


def test_lookup_join_matches_null_keys_and_preserves_column_order(spark):
    df = make_df(spark, "v int, k string", [(1, "a"), (2, None), (3, ""), (4, "b")])
    lookup_df = make_df(spark, "k string, w int", [("a", 10), (None, 20)])
    expected = [(1, "a", 10), (2, None, 20), (3, "", None), (4, "b", None)]
    assert_rows(lookup_join(df, lookup_df, "k", "left"), expected)
    assert_rows(lookup_join(df, lookup_df, "k", "left_anti"), [(3, ""), (4, "b")])


def test_match_flag_does_not_duplicate_rows(spark):
    df = make_df(spark, "k int", [(1,), (2,)])
    other_df = make_df(spark, "k int", [(1,), (1,), (3,)])
    assert_rows(with_match_flag(df, other_df, ["k"], "found"), [(1, True), (2, False)])


def test_group_totals_treat_null_as_a_group(spark):
    df = make_df(spark, "k int, v int", [(None, 1), (None, 2), (0, 4)])
    assert_rows(
        with_group_totals(df, ["k"], total=F.sum("v")),
        [(None, 1, 3), (None, 2, 3), (0, 4, 4)],
    )


@pytest.mark.parametrize("group_limit_threshold", ["1000", "-1"])
def test_top_per_group(spark, configure, group_limit_threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_threshold})
    df = spark.range(5000).withColumn("k", least(col("id"), lit(1)))
    assert_rows(
        top_per_group(df, ["k"], [desc("id")], 2),
        [(0, 0, 1), (4999, 1, 1), (4998, 1, 2)],
    )


@pytest.mark.parametrize("slice_rows", [1, 7, 100_000])
def test_lags_and_running_totals_match_sequential_computation(
    spark, configure, slice_rows
):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 1, i, None]), i // 50, i, rng.choice([None, i]))
        for i in range(400)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[2])), key=lambda row: row[0]
    ):
        sorted_rows = list(group)
        values = [row[3] for row in sorted_rows]
        window_values = zip(
            [None, *values],
            range(1, len(values) + 1),
            accumulate(value or 0 for value in values),
        )
        expected += [row + extra for row, extra in zip(sorted_rows, window_values)]
    rng.shuffle(rows)
    result = with_lags_and_running_totals(
        make_df(spark, "k int, t int, id int, v int", rows),
        ["k"],
        ["t", "id"],
        previous={"before": "v"},
        totals={"number": lit(1), "total": col("v")},
    )
    assert_rows(result, expected)


def test_slices_split_skewed_key_with_identical_timestamps(spark):
    skewed_df = spark.range(100_000).selectExpr("7 AS k", "0 AS t", "id")
    slice_sizes = (
        with_slices(skewed_df, ["k"], ["t", "id"], 1000).groupBy("_slice").count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 10_000


def test_as_of_join_matches_latest_state_at_or_before_event(spark, configure):
    configure({SLICE_ROWS_SETTING: "5"})
    rng = random.Random(9)
    events = [
        (i, rng.choice([1, 1, 2, 3, None]), rng.randrange(20)) for i in range(100)
    ]
    states = [(rng.choice([1, 2, None]), rng.randrange(3, 20), i) for i in range(40)]

    def get_state_as_of(key, ts):
        candidates = [
            state[1:]
            for state in states
            if key is not None and state[0] == key and state[1] <= ts
        ]
        return max(candidates, default=(None, None))

    joined = as_of_join(
        make_df(spark, "event int, k int, t int", events),
        make_df(spark, "k int, since int, state int", states),
        "k",
        ("t", "event"),
        ("since", "state"),
    )
    assert_rows(joined, [event + get_state_as_of(*event[1:]) for event in events])


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    chain_edges = [(i, i + 1) for i in range(70)]
    cycle_edges = [
        (100, 100),
        (200, 201),
        (201, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (400, 401),
        (401, 300),
    ]
    result = resolve_chains(
        make_df(spark, "node int, successor int", chain_edges + cycle_edges)
    )
    assert_rows(
        result,
        [(i, 70, 70 - i) for i, _ in chain_edges]
        + [(node, None, None) for node, _ in cycle_edges],
    )


@pytest.mark.parametrize("cell_width", [1, 16, 1000])
def test_range_join_matches_brute_force_search(spark, cell_width):
    rng = random.Random(2)
    starts = [rng.randrange(-20, 200) for _ in range(40)]
    ranges = [
        (i, start, start + rng.choice([-1, 0, 3, 3, 15, 60]))
        for i, start in enumerate(starts)
    ]

    def find_narrowest_range(number):
        matches = [
            (last - first, i) for i, first, last in ranges if first <= number <= last
        ]
        return min(matches)[1] if matches else None

    numbers_df = make_df(spark, "n bigint", [(n,) for n in [None, *range(200)]])
    ranges_df = make_df(spark, "id int, first bigint, last bigint", ranges)
    result = join_narrowest_range(
        numbers_df, "n", ranges_df, ("first", "last"), "id", range(0, 200, cell_width)
    )
    assert_rows(
        result.select("n", "id"),
        [(None, None), *((n, find_narrowest_range(n)) for n in range(200))],
    )


@pytest.mark.parametrize("tile_size", [1, 4, 100])
def test_tiled_self_join_yields_each_pair_once(spark, tile_size):
    df = spark.range(30).selectExpr("id % 2 AS g", "id")
    result = tiled_self_join(df, "g", "id", tile_size)
    assert_rows(
        result, [(a % 2, a, b) for a, b in combinations(range(30), 2) if a % 2 == b % 2]
    )


@pytest.mark.parametrize(
    "files",
    [[[1, 3, 2], [4]], [[1, 5], [], [4, 6]], [[*range(1, 100_001), 0]]],
    ids=["within a file", "between files", "between blocks"],
)
def test_check_order_detects_out_of_order_row(spark, tmp_path, files):
    for file_index, values in enumerate(files):
        pq.write_table(
            arrow_table("v int", [(v,) for v in values]),
            tmp_path / f"part-{file_index}.parquet",
        )
    with pytest.raises(ValueError, match="out of order in 1 places"):
        check_order(spark.read.parquet(str(tmp_path)), [col("v")])


@pytest.mark.parametrize(
    "changed",
    [
        [(1, None)],
        [(1, None), (2, 2), (2, 2)],
        [(1, None), (2, 3)],
        [(None, 1), (2, 2)],
    ],
)
def test_check_same_rows_detects_missing_added_and_changed_rows(spark, changed):
    original_df = make_df(spark, "a int, b int", [(1, None), (2, 2)])
    with pytest.raises(ValueError, match="lost, added or changed"):
        check_same_rows(original_df, make_df(spark, "a int, b int", changed))
