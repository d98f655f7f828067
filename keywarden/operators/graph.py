"""Graph traversals of arbitrary depth, implemented as iterative joins.

Each iteration doubles the distance covered (pointer jumping), so a chain of a million rows takes
about twenty iterations instead of a million. Each iteration is staged to shared storage, which
keeps query plans short and lets a job survive executor loss. Many nodes end up pointing at the same
few, so the joins are skew-aware.

When nodes have several edges, jumping over a node pairs every incoming edge with every outgoing
one. Each iteration therefore has a row budget, and anything over it advances one hop at a time
instead. This can add iterations, but never changes the result.

Nodes are stored in a ``node`` column and edges point from ``node`` to ``next``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from keywarden.functions.columns import total, union_all
from keywarden.operators.census import key_frequencies
from keywarden.operators.skew import skew_join
from keywarden.session import run_concurrently
from keywarden.sources.scratch import StagedUnion, Staged, stage

# An iteration's row budget is PASS_GROWTH times its input rows, but at least MIN_PASS_BUDGET.
PASS_GROWTH = 4
MIN_PASS_BUDGET = 2_000_000


def _row_budget(row_count: int) -> int:
    return max(PASS_GROWTH * row_count, MIN_PASS_BUDGET)


def _join_next_hop(
    df: DataFrame, next_hops: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df.next`` to ``next_hops.node``, renaming the other right-side columns ``then_*``."""
    next_hops = next_hops.toDF(
        *("next" if name == "node" else f"then_{name}" for name in next_hops.columns)
    )
    return skew_join(df, next_hops, ["next"], how)


def _advance(previous: Staged, df: DataFrame, **measures: Column) -> Staged:
    next_state = stage(df, **measures)
    previous.discard()
    return next_state


def follow_chains(edges: DataFrame) -> DataFrame:
    """Follow each chain to its terminal node and return ``(node, end, hops)``.

    ``edges`` has one row per node; its ``next`` is another node, or null for a terminal node.
    ``end`` and ``hops`` are both null if the chain never terminates.
    """
    is_active = ~col("arrived")
    state = stage(
        edges.select(
            "node",
            coalesce("next", "node").alias("next"),
            col("next").isNotNull().cast("bigint").alias("hops"),
            col("next").isNull().alias("arrived"),
        ),
        walking=count_if(is_active),
    )
    completed = StagedUnion(state, "arrived")
    # Distances to a terminal node are contiguous: if an iteration completes no path, none will.
    while 0 < state.measures["walking"] < state.row_count:
        active_paths = state.rows.filter(is_active)
        extended = _join_next_hop(
            active_paths, union_all([active_paths, completed.rows])
        ).select(
            "node",
            col("then_next").alias("next"),
            (col("hops") + col("then_hops")).alias("hops"),
            col("then_arrived").alias("arrived"),
        )
        state = stage(extended, walking=count_if(is_active))
        completed.add(state)
    endpoints = completed.rows.select("node", col("next").alias("end"), "hops")
    return union_all([endpoints, state.rows.filter(is_active).select("node")])


def cycle_members(edges: DataFrame) -> DataFrame:
    """Return ``(node, cycle)`` for each node on a cycle, where ``cycle`` is its smallest node.

    ``edges`` has one row per node. Each iteration drops nodes whose path has terminated or that
    have no incoming path. Once no node is dropped and no label decreases, only whole cycles remain.
    """
    non_null_edges = edges.filter(col("next").isNotNull())
    state = stage(non_null_edges.select("node", "next", col("node").alias("cycle")))
    while state.row_count:
        paths = state.rows.select("node", "next", "cycle")
        previous_count = state.row_count
        referenced = paths.join(
            paths.select(col("next").alias("node")).distinct(), "node", "semi"
        )
        extended = _join_next_hop(referenced, paths).select(
            "node",
            col("then_next").alias("next"),
            least("cycle", "then_cycle").alias("cycle"),
            (col("then_cycle") < col("cycle")).alias("lowered"),
        )
        state = _advance(state, extended, lowered=count_if("lowered"))
        if state.row_count == previous_count and not state.measures["lowered"]:
            break
    return state.rows.select("node", "cycle")


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the longest path length from each node with outgoing edges, as ``(node, steps)``.

    Nodes that are on a cycle or can reach one are excluded.
    """
    is_open = col("next").isNotNull()
    open_count = col("open")
    is_settled = col("settled")
    state = _summarize_paths(edges.select("node", "next", lit(1.0).alias("steps")))
    budget = _row_budget(state.measures["open"])
    settled = StagedUnion(state, is_settled)
    while state.measures["open"]:
        paths = state.rows.filter(is_open)
        unsettled = state.rows.filter(~is_settled)
        if state.measures["needless"]:
            cyclic_nodes = state.rows.filter(is_settled & (open_count > 0)).select(
                "node"
            )
            paths = skew_join(paths, cyclic_nodes, ["node"], "anti")
        next_hops = paths
        max_fanout = budget // state.measures["open"]
        if state.measures["widest"] > max_fanout:
            hub_nodes = unsettled.filter(open_count > max_fanout).select("node")
            self_loops = hub_nodes.withColumns({"next": col("node"), "steps": lit(0)})
            next_hops = union_all(
                [skew_join(paths, hub_nodes, ["node"], "anti"), self_loops]
            )
        extended = _join_next_hop(
            paths, union_all([next_hops, unsettled, settled.rows]), "left"
        ).select(
            "node",
            col("then_next").alias("next"),
            (col("steps") + zeroifnull("then_steps")).alias("steps"),
        )
        state = _summarize_paths(union_all([extended, unsettled]))
        # While any unsettled node has only finite paths, one such node has only settled successors.
        if not state.measures["finished"]:
            break
        settled.add(state)
    finite = settled.rows.filter(col("steps") < math.inf)
    return finite.select("node", col("steps").cast("bigint"))


def _summarize_paths(paths: DataFrame) -> Staged:
    """Stage the longest path per node pair, plus a summary row per node with a null ``next``.

    The summary holds the length of the node's longest completed path and its count of ``open``
    paths. A path that returns to its start is completed with infinite length. A node is ``settled``
    once it has such a path, or no open paths.
    """
    is_open = col("next") != col("node")
    is_cycle = col("next") == col("node")
    completed_length = when(is_cycle, math.inf).when(col("next").isNull(), col("steps"))
    longest = paths.groupBy("node", "next").agg(F.max("steps").alias("steps"))
    open_count = col("open")
    is_infinite = col("steps").eqNullSafe(math.inf)
    per_node = (
        longest.groupBy("node")
        .agg(F.max(completed_length).alias("steps"), count_if(is_open).alias("open"))
        .withColumn("settled", is_infinite | (open_count == 0))
    )
    return stage(
        union_all([longest.filter(is_open), per_node]),
        open=total(open_count, ~is_infinite),
        needless=total(open_count, is_infinite),
        widest=F.max(when(~is_infinite, open_count)),
        finished=count_if(~is_infinite & (open_count == 0)),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(node, next, hops)`` with the fewest hops for each pair one or more edges apart.

    Once all pairs up to some distance are known, those at exactly that distance are extended by
    the known paths, which can resolve every distance up to twice as far.
    """
    pair_key, hops = ["node", "next"], col("hops")
    state = stage(
        edges.select(*pair_key).distinct().withColumn("hops", lit(1)), far=count("*")
    )
    all_paths = StagedUnion(state)
    known_count = state.row_count
    distance = 1
    while state.measures["far"]:
        known_paths = all_paths.rows
        frontier = state.rows.filter(hops == distance)
        stride = 1
        if distance > 1:
            stride = (
                _max_stride_within_budget(
                    frontier, known_paths, _row_budget(known_count)
                )
                or distance
            )
        distance += stride
        extended = (
            _join_next_hop(frontier, known_paths.filter(hops <= stride))
            .groupBy("node", col("then_next").alias("next"))
            .agg(F.min(hops + col("then_hops")).alias("hops"))
        )
        state = stage(
            extended.join(known_paths, pair_key, "anti"), far=count_if(hops == distance)
        )
        all_paths.add(state)
        known_count += state.row_count
    return all_paths.rows


def _max_stride_within_budget(
    frontier: DataFrame, known_paths: DataFrame, budget: int
) -> int | None:
    """Return how many hops ``frontier`` can advance within budget: at least 1, None if all fit."""
    incoming_counts = frontier.groupBy(col("next").alias("node")).agg(
        count("*").alias("paths")
    )
    cost = (
        skew_join(known_paths, incoming_counts, ["node"], "inner")
        .groupBy("hops")
        .sum("paths")
    )
    total_rows = 0
    for hops, row_count in sorted(cost.collect()):
        total_rows += row_count
        if total_rows > budget:
            return max(hops - 1, 1)
    return None


def reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct ``node`` values reachable from ``seeds``, including the seeds.

    This is a breadth-first search that adds shortcut edges of twice the length in each iteration.
    """
    # Seeds and edge endpoints may have numeric types of different widths.
    endpoints = edges.select(coalesce("node", "next"))
    node_type = seeds.select("node").union(endpoints).schema[0].dataType
    frontier = stage(seeds.select(col("node").cast(node_type)).dropna().distinct())
    valid_edges = edges.select(
        *(col(name).cast(node_type) for name in ("node", "next"))
    ).dropna()
    shortcuts = stage(
        skew_join(
            valid_edges.distinct(),
            frontier.rows.toDF("next"),
            ["next"],
            "anti",
            like=valid_edges,
        )
    )
    visited = StagedUnion(frontier)
    all_edges = StagedUnion(shortcuts)
    budget = _row_budget(shortcuts.row_count)
    while frontier.row_count:
        successors = skew_join(all_edges.rows, frontier.rows, ["node"], "semi").select(
            "next"
        )
        unvisited = (
            successors.toDF("node").distinct().join(visited.rows, "node", "anti")
        )
        if shortcuts.row_count:
            doubled = _two_hop_edges(
                shortcuts.rows, max(budget // shortcuts.row_count // 2, 1)
            )
            frontier, shortcuts = run_concurrently(
                edges.sparkSession, stage, [unvisited, doubled]
            )
            all_edges.add(shortcuts)
        else:
            frontier = stage(unvisited)
        visited.add(frontier)
    return visited.rows


def _two_hop_edges(edges: DataFrame, max_degree: int) -> DataFrame:
    """Build two-hop edges, except via nodes whose in- and out-degree both exceed ``max_degree``."""
    degrees = key_frequencies(
        {"in": edges.select("next"), "out": edges.select("node")}, ["node"]
    )
    hub_nodes = degrees.filter(least("in", "out") > max_degree).select("node")
    next_hops = skew_join(edges, hub_nodes, ["node"], "anti")
    return (
        _join_next_hop(edges, next_hops)
        .select("node", col("then_next").alias("next"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)``, where ``root`` is the smallest node in the node's component.

    Only nodes with an edge to another node are included. Edges are undirected. They are rewired
    towards smaller nodes until every component is a star, using the alternating algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    node, next_node = col("node"), col("next")

    def find_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("next").alias("lowest"))

    def stage_edges(previous: Staged, df: DataFrame) -> Staged:
        deduplicated = df.groupBy("node", "next").agg(bool_or("moved").alias("moved"))
        return _advance(previous, deduplicated, moved=count_if("moved"))

    oriented_edges = edges.filter(node != next_node).select(
        greatest(node, next_node).alias("node"), least(node, next_node).alias("next")
    )
    state = stage(oriented_edges.distinct())
    changed_count = state.row_count
    while changed_count:
        # Large star: redirect each edge to the smallest neighbour of its destination.
        large_star = _join_next_hop(
            state.rows, find_min_neighbours(state.rows), how="left"
        ).select(
            node,
            coalesce("then_lowest", next_node).alias("next"),
            col("then_lowest").isNotNull().alias("moved"),
        )
        state = stage_edges(state, large_star)
        changed_count = state.measures["moved"]
        # Small star: keep only each node's smallest neighbour and reconnect the others to it.
        needs_rewire = next_node != col("lowest")
        small_star = skew_join(
            state.rows, find_min_neighbours(state.rows), ["node"]
        ).select(
            when(needs_rewire, next_node).otherwise(node).alias("node"),
            col("lowest").alias("next"),
            needs_rewire.alias("moved"),
        )
        state = stage_edges(state, small_star)
        changed_count += state.measures["moved"]
    leaves = state.rows.select(node, next_node.alias("root"))
    return leaves.union(leaves.select(col("root").alias("node"), "root").distinct())
