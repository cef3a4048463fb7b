"""Test graph jobs against dense linear algebra, and against reference SQL on edge-case topologies."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from sitemill.catalog import JOBS, get_reference_sql
from sitemill.graph.importance import hub_and_authority_scores, page_rank
from sitemill.graph.links import LinkGraph
from sitemill.graph.suggestions import suggest_links
from sitemill.plans.workspace import Journal
from tests.comparison import assert_matches_sql, assert_rows, run_sql
from tests.tables import write_tables


def write_graph(directory, nodes, links):
    return write_tables(
        directory, articles=[(node, 1) for node in nodes], article_links=links
    )


def load_adjacency_matrix(data_dir):
    """Return the sorted article IDs and the adjacency matrix (rows are sources, columns are targets)."""
    ids = [
        row[0]
        for row in run_sql("SELECT article_id FROM articles ORDER BY 1", data_dir)[1]
    ]
    links = set(run_sql("FROM article_links", data_dir)[1])
    return ids, np.array(
        [[a != b and (a, b) in links for b in ids] for a in ids], dtype=float
    )


@pytest.fixture(params=["odd_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_page_rank_is_within_one_percent_of_exact_solution(spark, data_dir):
    ids, adjacency = load_adjacency_matrix(data_dir)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(ids)
    )
    exact = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transitions.T, np.full(len(ids), 0.15 / len(ids))
    )
    ranks = np.array(
        sorted(page_rank(LinkGraph.read(spark, data_dir), hub_links=2).collect())
    )
    np.testing.assert_allclose(ranks[:, 1], exact, rtol=0.01)
    assert ranks[:, 1].sum() == pytest.approx(1)
    np.testing.assert_array_equal(
        ranks[:, [0, 2, 3]].T, [ids, adjacency.sum(axis=0), adjacency.sum(axis=1)]
    )


def test_hubs_and_authorities_match_ten_power_iterations(spark, data_dir):
    ids, adjacency = load_adjacency_matrix(data_dir)
    hubs = np.ones(len(ids))
    for _ in range(10):
        authorities = adjacency.T @ hubs / (adjacency.T @ hubs).sum()
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
    scores_df = hub_and_authority_scores(LinkGraph.read(spark, data_dir), hub_links=2)
    assert_rows(scores_df, zip(ids, hubs.tolist(), authorities.tolist()))


@pytest.mark.parametrize(
    "name, first, second",
    [
        ("article_pagerank", (0.5, 0, 0), (0.5, 0, 0)),
        ("hubs_and_authorities", (0.0, 0.0), (0.0, 0.0)),
        ("link_components", (1, 1), (2, 1)),
        ("link_strong_components", (1, 1), (2, 1)),
        ("link_communities", (1, 1), (2, 1)),
        ("link_distances", (0, None), (None, None)),
        ("link_triangles", (0, 0, 0.0), (0, 0, 0.0)),
        ("link_core_numbers", (0, 0), (0, 0)),
        ("link_betweenness", (0.0,), (0.0,)),
    ],
)
def test_job_handles_isolated_nodes(spark, tmp_path, name, first, second):
    input_dir = write_graph(tmp_path, [1, 2], [(1, 1), (1, None), (2, 3)])
    assert_rows(JOBS[name](spark, input_dir), [(1, *first), (2, *second)])


@pytest.mark.parametrize(
    "name",
    ["link_components", "link_distances", "link_strong_components", "link_triangles"],
)
def test_job_matches_sql_on_hub_chain_with_shortcuts_and_cycle(spark, tmp_path, name):
    ids = random.Random(5).sample(range(-1000, 1000), 700)
    hub = ids[0]
    spokes = ids[1:200]
    chain = ids[200:680]
    cycle = ids[680:]
    links = (
        [(spoke, hub) for spoke in spokes]
        + list(pairwise(spokes[::3]))
        + list(pairwise([hub, *chain, spokes[0]]))
    )
    links += [
        (hub, chain[300]),
        (chain[10], chain[310]),
        (chain[400], chain[5]),
        *pairwise([*cycle, cycle[0]]),
    ]
    input_dir = write_graph(tmp_path, ids, links)
    assert_matches_sql(
        JOBS[name](spark, input_dir), get_reference_sql(JOBS[name]), input_dir
    )


def test_distances_on_long_bidirectional_chain_take_few_iterations(
    spark, tmp_path, caplog
):
    chain = list(pairwise(range(5000)))
    input_dir = write_graph(tmp_path, range(5000), chain + [(b, a) for a, b in chain])
    with caplog.at_level("INFO", "sitemill.plans.workspace"):
        distances_df = JOBS["link_distances"](spark, input_dir, start=0)
    assert_rows(distances_df, [(0, 0, None), *((b, b, a) for a, b in chain)])
    assert 0 < len(caplog.records) < 30


@pytest.mark.parametrize(
    "seed, name", [*enumerate(["link_distances"] * 2 + ["link_strong_components"])]
)
def test_job_matches_sql_on_sparse_random_graph(spark, tmp_path, seed, name):
    rng = random.Random(seed)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(400)]
    input_dir = write_graph(
        tmp_path, range(300), links + [(b, a) for a, b in links[::2]]
    )
    assert_matches_sql(
        JOBS[name](spark, input_dir), get_reference_sql(JOBS[name]), input_dir
    )


def test_communities_have_high_modularity_and_are_labelled_by_min_node_id(
    spark, sample_data
):
    ids, adjacency = load_adjacency_matrix(sample_data)
    edges = np.maximum(adjacency, adjacency.T)
    nodes, labels, sizes = np.array(
        sorted(JOBS["link_communities"](spark, sample_data).collect())
    ).T
    same_label = labels[:, None] == labels
    degrees = edges.sum(axis=0)
    assert (
        (edges - np.outer(degrees, degrees) / edges.sum()) * same_label
    ).sum() / edges.sum() >= 0.5
    np.testing.assert_array_equal(
        [nodes, labels, sizes], [ids, nodes[same_label.argmax(1)], same_label.sum(1)]
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_two_bridged_cliques_are_two_communities(
    spark, configure, tmp_path, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    links = [
        *combinations(range(6), 2),
        *combinations(range(6, 12), 2),
        (0, 6),
        (12, 13),
        (13, 12),
    ]
    expected = [(node, node // 6 * 6, 6) for node in range(12)] + [
        (12, 12, 2),
        (13, 12, 2),
        (14, 14, 1),
    ]
    assert_rows(
        JOBS["link_communities"](spark, write_graph(tmp_path, range(15), links)),
        expected,
    )


def test_community_detection_raises_if_not_converged(spark, sample_data):
    with pytest.raises(RuntimeError, match="not settled"):
        JOBS["link_communities"](spark, sample_data, max_passes=2)


def test_distances_on_layered_graph_write_each_node_once(spark, tmp_path, monkeypatch):
    row_counts, original_append = [], Journal.append

    def append_spy(journal, rows, **metrics):
        row_counts.append(
            (appended_df := original_append(journal, rows, **metrics)).count()
        )
        return appended_df

    monkeypatch.setattr(Journal, "append", append_spy)
    links = [(a, b) for a in range(62) for b in range(62) if b // 2 == a // 2 + 1]
    distances_df = JOBS["link_distances"](
        spark, write_graph(tmp_path, range(62), links), start=0
    )
    expected_reachable = [(node, node // 2, node // 2 * 2 - 2) for node in range(2, 62)]
    assert_rows(distances_df, [(0, 0, None), (1, None, None), *expected_reachable])
    assert sum(row_counts) == 61 and len(row_counts) <= 9


@pytest.mark.parametrize("hub_degree", [2, 12])
def test_hub_degree_threshold_does_not_affect_suggestions(spark, tmp_path, hub_degree):
    rng = random.Random(8)
    links = [(rng.randrange(150), int(150 * rng.random() ** 5)) for _ in range(300)]
    input_dir = write_graph(tmp_path, range(150), links)
    suggestions_df = suggest_links(
        LinkGraph.read(spark, input_dir), hub_degree=hub_degree
    )
    assert_matches_sql(
        suggestions_df, get_reference_sql(JOBS["link_suggestions"]), input_dir
    )


def test_suggestions_avoid_cross_joining_neighbours_of_large_hub(spark):
    links_df = spark.range(1, 100_001).selectExpr("id AS src", "0L AS dst")
    suggestions_df = suggest_links(
        LinkGraph(spark.range(100_001).toDF("node"), links_df)
    )
    assert tuple(
        suggestions_df.selectExpr("count(*)", "max(suggested_id)", "max(score)").first()
    ) == (500_000, 6, 1e-5)
