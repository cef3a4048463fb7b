"""Test k-cores, betweenness, SCCs and link suggestions against Python references, and check iteration costs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import broadcast, spark_partition_id

from sitemill.catalog import JOBS
from sitemill.graph import betweenness as betweenness_module
from sitemill.graph import cores as cores_module
from sitemill.graph import path_shares, suggestions
from sitemill.graph.betweenness import betweenness
from sitemill.graph.bundles import Level, Tile, expand_frontier, backpropagate_tile
from sitemill.graph.cores import core_numbers
from sitemill.graph.distances import shortest_paths
from sitemill.graph.links import (
    LinkGraph,
    assign_group_representatives,
    with_endpoint_labels,
)
from sitemill.graph.peeling import peel
from sitemill.graph.strong_components import strong_components
from sitemill.graph.suggestions import suggest_links
from sitemill.operators import joins
from sitemill.plans.tasks import sizes_to_offsets
from sitemill.plans.workspace import Journal, materialize
from tests.comparison import assert_rows
from tests.plans import measured_work
from tests.tables import make_df


def make_graph(spark, num_nodes, links):
    links = make_df(
        spark, "src bigint, dst bigint", sorted({(a, b) for a, b in links if a != b})
    )
    return LinkGraph(spark.range(num_nodes).toDF("node"), materialize(links))


def build_adjacency_list(links):
    neighbours = defaultdict(set)
    for a, b in (
        pair for link in links for pair in (link, link[::-1]) if link[0] != link[1]
    ):
        neighbours[a].add(b)
    return neighbours


def shortest_paths_from(source, links):
    """Map each node reachable from the source to its (distance, shortest path count)."""
    visited, frontier = {}, Counter([source])
    while frontier:
        hops = 1 + max((distance for distance, _ in visited.values()), default=-1)
        visited |= {node: (hops, path_count) for node, path_count in frontier.items()}
        frontier = sum(
            (
                Counter({b: frontier[a]})
                for a, b in set(links)
                if a in frontier and b not in visited
            ),
            Counter(),
        )
    return visited


def zipf_links(num_nodes, out_degree):
    rng = random.Random(num_nodes)
    ids = rng.sample(range(num_nodes), num_nodes)
    return [
        (node, ids[int(num_nodes ** rng.random()) - 1])
        for node in range(num_nodes)
        for _ in range(out_degree)
    ]


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "_PUSH_FROM_BYTES", 0)


@pytest.fixture
def appended(monkeypatch):
    """Record the number of rows written by each Journal.append call."""
    row_counts, original_append = [], Journal.append

    def append_spy(journal, rows, **metrics):
        row_counts.append(
            (appended_df := original_append(journal, rows, **metrics)).count()
        )
        return appended_df

    monkeypatch.setattr(Journal, "append", append_spy)
    return row_counts


@pytest.mark.parametrize("block_edges", [30, 10**6])
def test_core_numbers_match_sequential_peeling(spark, as_if_large, block_edges):
    links = (
        zipf_links(60, 4)
        + list(combinations(range(55, 64), 2))
        + [(i, 32 + i // 2) for i in range(65, 80)]
    )
    links += [
        (0, 64),
        *pairwise([1, 80, 81, 82, 83, 84, 82]),
        (85, 86),
        *pairwise([87, 88, 89, 87]),
    ]
    remaining = build_adjacency_list(links)
    cores = Counter()
    k = 0
    while remaining:
        node = min(remaining, key=lambda node: len(remaining[node]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    expected = [
        (node, len(build_adjacency_list(links)[node]), cores[node])
        for node in range(92)
    ]
    assert max(degree for _, degree, _ in expected) > 30
    assert_rows(core_numbers(make_graph(spark, 92, links), block_edges), expected)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=20),
    st.integers(1, 12),
)
def test_block_peeling_matches_h_index_fixed_point(links, block_size):
    neighbours = build_adjacency_list([(0, 1), *links])
    bounds = {node: max(len(adjacent), 2) for node, adjacent in neighbours.items()}
    block = sorted(node for node in neighbours if node < block_size)
    for node in block * sum(bounds.values()):
        neighbour_bounds = sorted(
            (bounds[other] for other in neighbours[node]), reverse=True
        )
        bounds[node] = max(2, *map(min, enumerate(neighbour_bounds, 1)))
    edges = np.array(
        [
            (node, other, len(neighbours[other]))
            for node in block
            for other in neighbours[node]
        ]
    )
    assert list(zip(*peel(*edges.T))) == [(node, bounds[node]) for node in block]


def test_large_core_number_updates_respect_broadcast_row_limit(
    spark, as_if_large, monkeypatch
):
    links = [(3 * a - 90, 3 * b - 90) for a, b in zipf_links(70, 5)]
    graph = LinkGraph(
        spark.range(-90, 120, 3).toDF("node"), make_graph(spark, 0, links).links
    )
    expected = core_numbers(graph).collect()
    broadcast_counts = []

    def broadcast_spy(df):
        broadcast_counts.append(df.count())
        return broadcast(df)

    monkeypatch.setattr(joins, "broadcast_if_small", broadcast_spy)
    monkeypatch.setattr(cores_module, "_MOST_BROADCAST_ROWS", 5)
    assert_rows(core_numbers(graph, block_edges=60), expected)
    assert 0 < max(broadcast_counts) <= 5


def test_peeling_cascade_within_block_needs_no_extra_iterations(spark, appended):
    links = [
        (node, node + step)
        for node in range(5_000)
        for step in (1, 2, 3)
        if node + step < 5_000
    ]
    cores_df = core_numbers(make_graph(spark, 5_000, links))
    assert_rows(cores_df.drop("degree"), [(node, 3) for node in range(5_000)])
    assert appended[1:] == [0]


def test_core_numbers_on_long_bridging_and_dangling_chains_take_few_iterations(
    spark, caplog
):
    links = [*combinations(range(4), 2), *pairwise(range(3, 4_000)), (2_000, 2_002)]
    with caplog.at_level("INFO", "sitemill.plans.workspace"):
        cores_df = core_numbers(make_graph(spark, 4_000, links))
    assert_rows(
        cores_df.drop("degree"),
        [(node, 1 + (node <= 2_002) + (node < 4)) for node in range(4_000)],
    )
    assert len(caplog.records) < 35


@pytest.mark.parametrize("task_links", [10**6, 0])
def test_exact_betweenness_matches_brute_force(spark, monkeypatch, task_links):
    monkeypatch.setattr(path_shares, "_SEARCHES_AT_ONCE", 50)
    rng = random.Random(51)
    links = [(rng.randrange(36), rng.randrange(36)) for _ in range(110)] + [
        (36, 37),
        (37, 38),
    ]
    paths = [shortest_paths_from(node, links) for node in range(40)]
    expected = [0.0] * 40
    for a, node, b in permutations(range(40), 3):
        if (
            node in paths[a]
            and b in paths[node]
            and paths[a][node][0] + paths[node][b][0] == paths[a][b][0]
        ):
            expected[node] += (
                paths[a][node][1] * paths[node][b][1] / paths[a][b][1] / (39 * 38)
            )
    assert_rows(
        betweenness(make_graph(spark, 40, links), exact=True, task_links=task_links),
        enumerate(expected),
    )


@pytest.mark.parametrize("task_links", [0, 1_000])
def test_edge_betweenness_matches_brute_force(spark, task_links):
    rng = random.Random(53)
    links = {tuple(rng.sample(range(14), 2)) for _ in range(60)} | {(14, 15)}
    paths = [shortest_paths_from(node, links) for node in range(17)]
    expected = dict.fromkeys(links, 0.0)
    for (a, b), (src, dst) in product(permutations(range(17), 2), links):
        if src in paths[a] and b in paths[dst]:
            (hops_in, count_in), (hops_out, count_out), (hops, path_count) = (
                paths[a][src],
                paths[dst][b],
                paths[a][b],
            )
            expected[src, dst] += (
                (hops_in + 1 + hops_out == hops)
                * count_in
                * count_out
                / path_count
                / (17 * 16)
            )
    result_df = betweenness(
        make_graph(spark, 17, links), exact=True, task_links=task_links, of_links=True
    )
    assert_rows(result_df, [(*link, score) for link, score in expected.items()])


@pytest.mark.parametrize("links, expected", [([], []), ([(0, 1)], [(0, 1, 0.5)])])
def test_edge_betweenness_on_two_node_graph(spark, links, expected):
    assert_rows(betweenness(make_graph(spark, 2, links), of_links=True), expected)


def test_estimated_edge_betweenness_is_within_tolerance(spark, large_data):
    exact = np.array(
        sorted(JOBS["link_route_shares"](spark, large_data, exact=True).collect())
    )[:, 2]
    errors = np.abs(
        np.array(sorted(JOBS["link_route_shares"](spark, large_data).collect()))[:, 2]
        - exact
    )
    assert (errors <= 0.003 + 0.1 * exact).all() and errors.sum() <= 0.15 * exact.sum()


def test_edge_betweenness_meets_tolerance_with_small_sample(spark, monkeypatch):
    rng, search_counts = random.Random(54), []
    graph = make_graph(
        spark,
        5_000,
        [(a, rng.randrange(5_000)) for a in range(5_000) for _ in range(8)],
    )
    exact = np.array(sorted(betweenness(graph, exact=True, of_links=True).collect()))[
        :, 2
    ]

    def shares_in_tasks_spy(links, searches, of_links):
        search_counts.append(searches.count())
        return path_shares.shares_in_tasks(links, searches, of_links)

    monkeypatch.setattr(betweenness_module, "shares_in_tasks", shares_in_tasks_spy)
    result_df = betweenness(graph, first_searches=256, of_links=True)
    errors = np.abs(np.array(sorted(result_df.collect()))[:, 2] - exact)
    assert (errors <= 0.003 + 0.1 * exact).all() and errors.sum() <= 0.15 * exact.sum()
    assert sum(search_counts) < 1_200


def test_edge_betweenness_of_peripheral_links_meets_tolerance_on_first_sample(
    spark, monkeypatch
):
    rng, search_counts = random.Random(55), []
    links = [(a, rng.randrange(2_000)) for a in range(2_000) for _ in range(8)]
    for start in range(2_000, 5_000, 10):
        links += pairwise(
            [
                *range(start, start + 5),
                rng.randrange(2_000),
                *range(start + 5, start + 10),
            ]
        )
    graph = make_graph(spark, 5_000, links)
    exact = np.array(sorted(betweenness(graph, exact=True, of_links=True).collect()))[
        :, 2
    ]

    def shares_in_tasks_spy(links, searches, of_links):
        search_counts.append(searches.count())
        return path_shares.shares_in_tasks(links, searches, of_links)

    monkeypatch.setattr(betweenness_module, "shares_in_tasks", shares_in_tasks_spy)
    result_df = betweenness(graph, first_searches=1_024, of_links=True)
    errors = np.abs(np.array(sorted(result_df.collect()))[:, 2] - exact)
    assert len(search_counts) == 1
    assert (errors <= 0.003 + 0.1 * exact).all() and errors.sum() <= 0.15 * exact.sum()


def test_betweenness_handles_path_counts_that_overflow_double(spark):
    links = [(a, a // 3 * 3 + step) for a in range(2_097) for step in (3, 4, 5)]
    expected = [
        (node, 3 * (node // 3) * (699 - node // 3) / (2_099 * 2_098))
        for node in range(2_100)
    ]
    assert_rows(betweenness(make_graph(spark, 2_100, links), exact=True), expected)


def test_small_initial_sample_grows_until_betweenness_meets_tolerance(
    spark, large_data
):
    exact = np.array(
        sorted(JOBS["link_betweenness"](spark, large_data, exact=True).collect())
    )[:, 1]
    estimated = betweenness(LinkGraph.read(spark, large_data), first_searches=200)
    estimated = np.array(sorted(estimated.collect()))[:, 1]
    errors = np.abs(estimated - exact)
    assert (
        errors <= 0.003 + 0.1 * exact
    ).all() and 0 < errors.sum() <= 0.2 * exact.sum()
    assert (exact == 0).any() and not estimated[exact == 0].any()


def test_block_bfs_avoids_shuffling_one_row_per_search_and_node(spark):
    graph = make_graph(spark, 300, zipf_links(300, 30))
    with measured_work(spark) as metrics:
        result_df = betweenness(graph, exact=True, task_links=0)
    assert_rows(result_df, betweenness(graph, exact=True).collect())
    assert metrics["shuffled"] < 2 * 300 * 300 / 5


@pytest.mark.parametrize("of_links", [False, True])
def test_multi_block_bfs_matches_task_local_bfs(
    spark, as_if_large, monkeypatch, of_links
):
    monkeypatch.setattr(path_shares, "_BLOCK_LINKS", 2_000)
    links = [
        ((a - 200) << 40, (b - 200) << 40)
        for a, b in [*zipf_links(400, 20), (400, 0), (0, 401)]
    ]
    nodes_df = spark.range(-200 << 40, 205 << 40, 1 << 40)
    searches_df = nodes_df.selectExpr("id AS source", "hash(id) > 0 AS is_forward")
    args = (
        make_graph(spark, 0, links).links,
        searches_df.union(searches_df.limit(5)),
        of_links,
    )
    expected = path_shares.sum_contributions(
        path_shares.shares_in_tasks(*args)
    ).collect()
    assert len(set(links)) > 4_000 and len(expected) > 300
    assert_rows(path_shares.shares_in_blocks(*args), expected)


def test_batched_parallel_block_bfs_matches_task_local_bfs(spark, monkeypatch):
    links_df = make_graph(spark, 300, zipf_links(300, 20)).links
    searches_df = spark.range(300).selectExpr(
        "id AS source", "explode(array(true, false)) AS is_forward"
    )
    expected = path_shares.sum_contributions(
        path_shares.shares_in_tasks(links_df, searches_df, True)
    ).collect()
    monkeypatch.setattr(path_shares, "_BLOCK_LINKS", links_df.count() // 3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert_rows(path_shares.shares_in_blocks(links_df, searches_df, True), expected)


@pytest.mark.parametrize("of_links", [False, True])
def test_forward_and_reverse_bfs_share_one_iteration_per_hop_in_each_phase(
    spark, caplog, of_links
):
    searches_df = make_df(
        spark, "source bigint, is_forward boolean", [(0, True), (10, False)]
    )
    args = make_graph(spark, 11, pairwise(range(11))).links, searches_df, of_links
    with caplog.at_level("INFO", "sitemill.plans.workspace"):
        result_df = path_shares.shares_in_blocks(*args)
    assert len(caplog.records) < 2 * 10 + 10
    assert_rows(
        result_df,
        path_shares.sum_contributions(path_shares.shares_in_tasks(*args)).collect(),
    )


def test_multi_source_bfs_handles_overflowing_and_single_path_counts_together():
    links = [(a, a // 3 * 3 + step) for a in range(2_097) for step in (3, 4, 5)]
    src, dst = np.array(links + list(pairwise(range(2_100, 2_800)))).T
    tile = Tile(sizes_to_offsets(np.bincount(src, minlength=2_800)), dst)
    visited = np.zeros(2_800, np.uint64)
    visited[0], visited[2_100] = 1, 2**63
    levels = [Level(visited, np.ones(2, np.uint8))]
    while len((level := expand_frontier([(tile, levels[-1])], visited)).paths):
        levels.append(level)
        visited = visited | level.masks
    dependencies = np.zeros((3, 4))
    for hops in range(699, 0, -1):
        _, *dependencies = backpropagate_tile(
            tile, levels[hops - 1], levels[hops], np.array(dependencies), hops, None
        )
    assert len(levels) == 700 and np.allclose(
        dependencies, [[3, 1], [3, 1], [3 * 697, 697]], rtol=1e-9
    )


def test_strong_components_match_mutual_reachability(spark, as_if_large):
    rng = random.Random(52)
    links = [
        (a, min(max(a + rng.randint(-4, 6), 0), 59))
        for a in range(60)
        for _ in range(2)
    ]
    paths = [shortest_paths_from(node, links) for node in range(62)]
    components = [
        [other for other in paths[node] if node in paths[other]] for node in range(62)
    ]
    assert len({min(component) for component in components if len(component) > 1}) > 2
    expected = [
        (node, min(component), len(component))
        for node, component in enumerate(components)
    ]
    assert_rows(strong_components(make_graph(spark, 62, links)), expected)


@pytest.mark.parametrize("steps", [(1, 2), (1, -1)])
def test_strong_components_on_ring_lattice_take_few_iterations_and_write_only_deltas(
    spark, appended, steps
):
    links = [(node, (node + step) % 3_000) for node in range(3_000) for step in steps]
    assert_rows(
        strong_components(make_graph(spark, 3_000, links)),
        [(node, 0, 3_000) for node in range(3_000)],
    )
    assert len(appended) <= 25 and sum(appended) < 0.7 * 2 * 3_000 * len(appended)


def test_small_frontier_iterations_do_not_shuffle_visited_nodes(spark, as_if_large):
    def count_shuffled_rows(depth):
        layered_links = [
            (a, a // 2 * 2 + step) for a in range(2 * depth) for step in (2, 3)
        ]
        graph = make_graph(
            spark, 51_000, layered_links + [(0, leaf) for leaf in range(1_000, 51_000)]
        )
        with measured_work(spark) as metrics:
            assert shortest_paths(graph, 0).groupBy().max("hops").first()[0] == depth
        return metrics["shuffled"]

    assert count_shuffled_rows(18) - count_shuffled_rows(2) < 5_000


def test_suggestions_with_many_hubs_match_brute_force(spark):
    links = (
        zipf_links(250, 3)
        + [(spoke, 250 + spoke % 2) for spoke in range(252, 400)]
        + [(398, 251), (399, 250)]
    )
    neighbours = build_adjacency_list(links)
    expected = []
    for node in range(400):
        common_neighbours = {
            other: neighbours[node] & neighbours[other]
            for other in set(range(400)) - neighbours[node] - {node}
        }
        scores = {
            other: sum(Fraction(1, len(neighbours[neighbour])) for neighbour in common)
            for other, common in common_neighbours.items()
            if common
        }
        top_k = sorted(scores, key=lambda other: (-round(scores[other], 9), other))[:5]
        expected += [
            (node, i, other, len(common_neighbours[other]), float(scores[other]))
            for i, other in enumerate(top_k, 1)
        ]
    assert_rows(suggest_links(make_graph(spark, 400, links), hub_degree=4), expected)


def test_suggestion_candidate_pairs_scale_near_linearly_with_many_hubs(
    spark, monkeypatch
):
    original_unlinked = suggestions._unlinked
    pair_counts = Counter()

    def unlinked_spy(candidates, edges):
        pair_counts[num_nodes] += candidates.count()
        return original_unlinked(candidates, edges)

    monkeypatch.setattr(suggestions, "_unlinked", unlinked_spy)
    for num_nodes in (1_000, 10_000):
        assert (
            suggest_links(
                make_graph(spark, num_nodes, zipf_links(num_nodes, 8))
            ).count()
            == 5 * num_nodes
        )
    assert pair_counts[10_000] <= 15 * pair_counts[1_000]


def test_skewed_hub_and_group_keys_are_spread_across_partitions_without_aqe(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    graph = make_graph(spark, 8_000, [(node, 0) for node in range(8_000)])
    labels_df = graph.nodes.selectExpr("node", "sign(node) AS label")
    for df, num_rows in (
        (with_endpoint_labels(graph.links, labels_df), 7_999),
        (assign_group_representatives(labels_df, "group"), 8_000),
    ):
        partition_sizes = Counter(
            df.select(spark_partition_id(), "*").toArrow()[0].to_pylist()
        )
        assert (
            partition_sizes.total() == num_rows
            and max(partition_sizes.values()) < num_rows / 3
        )
