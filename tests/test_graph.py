"""Tests for the graph traversals against naive single-step reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from keywarden.operators import graph
from keywarden.operators.estate import table_dependents
from tests.helpers import to_multiset, make_df


def generate_single_successor_edges(seed):
    """Generate a long chain, cycles of power-of-two and other lengths, and trees attached to both."""
    rng = random.Random(seed)
    nodes = iter(rng.sample(range(-200, 200), 120))
    chain = [next(nodes) for _ in range(34)]
    successors = dict(zip(chain, [*chain[1:], None]))
    for length in (1, 2, 8, 19):
        cycle = [next(nodes) for _ in range(length)]
        successors |= dict(zip(cycle, [*cycle[1:], cycle[0]]))
    for node in nodes:
        successors[node] = rng.choice(
            [*list(successors)[-2:], rng.choice(list(successors)), chain[-1]]
        )
    return successors


def generate_multi_successor_edges(seed):
    """Extend the single-successor graph with shortcuts, branches and duplicate edges."""
    rng = random.Random(seed)
    successors = generate_single_successor_edges(seed)
    edges = [
        (node, successor)
        for node, successor in successors.items()
        if successor is not None
    ]
    nodes = list(successors)
    edges += [(nodes[n], nodes[rng.randrange(n + 1, 34)]) for n in range(0, 33, 4)]
    edges += [(node, rng.choice(nodes)) for node in nodes[-8:]]
    return edges + edges[:5]


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for node, target in edges:
        adjacency[node].add(target)
    return adjacency


def compute_distances(start, adjacency):
    distances, frontier, hops = {}, adjacency[start], 1
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {target for node in frontier for target in adjacency[node]} - set(
            distances
        )
        hops += 1
    return distances


@pytest.fixture(params=["ample budget", "no room to grow"])
def any_budget(request, monkeypatch):
    if request.param == "no room to grow":
        monkeypatch.setattr(graph, "MIN_PASS_BUDGET", 0)
        monkeypatch.setattr(graph, "PASS_GROWTH", 1)


def compute_longest_path_lengths(edges):
    adjacency = dict(build_adjacency_list(edges))
    lengths = {}
    for _ in adjacency:
        for node, targets in adjacency.items():
            if all(target in lengths or target not in adjacency for target in targets):
                lengths[node] = 1 + max(lengths.get(target, 0) for target in targets)
    return lengths


def make_edges_df(spark, edges):
    return make_df(spark, "node bigint, next bigint", edges)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_follow_chains(spark):
    successors = generate_single_successor_edges(1)
    expected = []
    for start in successors:
        node, hops = start, 0
        while successors[node] is not None and hops <= len(successors):
            node, hops = successors[node], hops + 1
        expected.append(
            (start, node, hops) if successors[node] is None else (start, None, None)
        )
    assert to_multiset(
        graph.follow_chains(make_edges_df(spark, successors.items()))
    ) == to_multiset(expected)


def test_follow_chains_with_only_cycles(spark):
    chains_df = graph.follow_chains(make_edges_df(spark, [(1, 2), (2, 1)]))
    assert to_multiset(chains_df) == to_multiset([(1, None, None), (2, None, None)])


@pytest.mark.parametrize("seed", [1, 2])
def test_cycle_members(spark, seed):
    successors = generate_single_successor_edges(seed)
    reachable_by_node = {
        node: compute_distances(node, build_adjacency_list(successors.items()))
        for node in successors
    }
    expected = [
        (node, min(reachable))
        for node, reachable in reachable_by_node.items()
        if node in reachable
    ]
    assert to_multiset(
        graph.cycle_members(make_edges_df(spark, successors.items()))
    ) == to_multiset(expected)


@pytest.mark.usefixtures("any_budget")
@pytest.mark.parametrize("seed", [1, 2])
def test_longest_path_lengths(spark, seed):
    edges = generate_multi_successor_edges(seed)
    assert to_multiset(
        graph.longest_path_lengths(make_edges_df(spark, edges))
    ) == to_multiset(compute_longest_path_lengths(edges).items())


def test_dense_cycle_does_not_slow_convergence_of_separate_chain(
    spark, monkeypatch, caplog
):
    chain_edges = [
        (n, n - offset) for n in range(100) for offset in (1, 2) if n >= offset
    ]
    cycle_edges = [
        (1000 + n, 1000 + (n * factor + 1) % 300)
        for n in range(300)
        for factor in (1, 7, 11, 13)
    ]
    monkeypatch.setattr(graph, "MIN_PASS_BUDGET", 100_000)
    with caplog.at_level("INFO", "keywarden"):
        assert to_multiset(
            graph.longest_path_lengths(make_edges_df(spark, chain_edges + cycle_edges))
        ) == to_multiset((n, n) for n in range(1, 100))
    assert caplog.text.count("Staged") <= 10


@pytest.mark.usefixtures("any_budget")
def test_shortest_paths(spark):
    edges = generate_multi_successor_edges(1)
    adjacency = build_adjacency_list(edges)
    expected = [
        (node, *entry)
        for node in dict(edges)
        for entry in compute_distances(node, adjacency).items()
    ]
    assert to_multiset(
        graph.shortest_paths(make_edges_df(spark, edges))
    ) == to_multiset(expected)


def test_longest_path_lengths_on_disjoint_graphs(spark):
    graphs = {
        1: set(generate_multi_successor_edges(1)),
        2: {(a + 1000, b + 1000) for a, b in generate_multi_successor_edges(2)[:70]},
    }
    lengths_df = graph.longest_path_lengths(make_edges_df(spark, graphs[1] | graphs[2]))
    assert to_multiset(lengths_df) == to_multiset(
        compute_longest_path_lengths(graphs[1] | graphs[2]).items()
    )


def test_shortest_paths_do_not_cross_databases(spark):
    graphs = {
        "a": generate_multi_successor_edges(1),
        "b": generate_multi_successor_edges(1)[::2],
    }
    rows = [
        (db, str(a), "fk", str(b)) for db, edges in graphs.items() for a, b in edges
    ]
    rows += [(db, parent, "pk", None) for db, _, _, parent in rows]
    expected = [
        (db, str(target), str(node), hops)
        for db, edges in graphs.items()
        for node in dict(edges)
        for target, hops in compute_distances(node, build_adjacency_list(edges)).items()
    ]
    schema = "db_name string, table_name string, role string, parent_table string"
    assert to_multiset(table_dependents(make_df(spark, schema, rows))) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("any_budget")
@pytest.mark.parametrize("backwards", [False, True])
def test_reachable(spark, backwards):
    edges = [
        edge[::-1] if backwards else edge for edge in generate_multi_successor_edges(3)
    ]
    seeds = [edges[1][0], edges[20][0], edges[45][0], 999]
    expected = set(seeds).union(
        *(compute_distances(seed, build_adjacency_list(edges)) for seed in seeds)
    )
    reachable_df = graph.reachable(
        make_df(spark, "node bigint", [*seeds, None]), make_edges_df(spark, edges)
    )
    assert to_multiset(reachable_df) == to_multiset([node] for node in expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components(spark):
    edges = [
        (a, b) for a, b in generate_single_successor_edges(4).items() if b is not None
    ]
    undirected_adjacency = build_adjacency_list(
        edge for a, b in edges if a != b for edge in ((a, b), (b, a))
    )
    expected = [
        (node, min(compute_distances(node, undirected_adjacency)))
        for node in list(undirected_adjacency)
    ]
    assert to_multiset(
        graph.connected_components(make_edges_df(spark, edges))
    ) == to_multiset(expected)


def test_high_degree_node_does_not_cause_join_explosion(spark):
    spokes_df = spark.range(1, 100_001)
    edges_df = spokes_df.selectExpr("-id AS node", "0L AS next").union(
        spokes_df.selectExpr("0L", "id")
    )
    assert to_multiset(
        graph.longest_path_lengths(edges_df).groupBy("steps").count()
    ) == to_multiset([(1, 1), (2, 100_000)])
    assert (
        graph.reachable(make_df(spark, "node bigint", [-1]), edges_df).count()
        == 100_002
    )
