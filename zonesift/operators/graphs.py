"""Iterative graph algorithms on edge tables whose nodes are identified by name.

Intermediate results are materialized to shared scratch storage, which truncates lineage and survives executor loss.
Convergence metrics are collected during that write, so they need no extra pass.
"""

from collections.abc import Callable, Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from zonesift.operators.joins import skew_join, allow_skew_split
from zonesift.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers during contraction.
_MAX_BUFFERED_BATCHES = 50
_CHECKPOINT_INTERVAL = 5


def _pointer_jump(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain by its target's chain, marking it done if that chain is done or missing."""
    successors = chains.selectExpr(
        "node AS target", "struct(target, hops, done) AS onward"
    )
    joined = chains.where("NOT done").join(successors, "target", "left")
    extended = joined.selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.done, true) AS done",
    )
    return extended.union(chains.where("done"))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to find its terminal node (``end``) and path length (``hops``).

    Both are null for a chain that enters a cycle. Pointer jumping doubles the distance covered per iteration.
    Once an iteration resolves no new chains, all remaining chains must lead to cycles.
    """
    initial_chains = pointers.selectExpr(
        "node", "target", "1L AS hops", "false AS done"
    )
    chains, unresolved_count = materialize_and_count(initial_chains, "chains")
    previous_count = None
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        chains, unresolved_count = materialize_and_measure(
            _pointer_jump(chains), "chains", expr("count_if(NOT done)")
        )
    return chains.selectExpr(
        "node", "IF(done, target, NULL) AS end", "IF(done, hops, NULL) AS hops"
    )


def _find_cycle_sizes(pointers: DataFrame) -> DataFrame:
    """Given non-terminating pointers, return each ``node`` on a cycle with that cycle's ``size``.

    Each iteration keeps only jump targets and doubles the jump length. Once the count converges, only cycles remain.
    """
    (jumps, remaining_count), previous_count = (
        materialize_and_count(pointers, "jumps"),
        None,
    )
    while remaining_count not in (0, previous_count):
        targeted = jumps.join(
            jumps.selectExpr("target AS node").distinct(), "node", "left_semi"
        )
        doubled = skew_join(
            targeted, jumps.selectExpr("node AS target", "target AS onward"), "target"
        )
        previous_count = remaining_count
        jumps, remaining_count = materialize_and_count(
            doubled.selectExpr("node", "onward AS target"), "jumps"
        )
    edges = pointers.join(jumps, "node", "left_semi").selectExpr(
        "node AS src", "target AS dst"
    )
    cycles = jumps.join(connected_components(edges), "node", "left").selectExpr(
        "node", "nvl(component, node) AS ring"
    )
    return skew_join(
        cycles, cycles.groupBy("ring").agg(F.count("*").alias("size")), "ring"
    ).select("node", "size")


def _cycle_reachability(pointers: DataFrame) -> DataFrame:
    """Compute ``reachability`` for non-terminating pointers from each node's path to a cycle plus the whole cycle."""
    cycles = materialize(_find_cycle_sizes(pointers), "rings")
    entry_paths = follow_pointers(pointers.join(cycles, "node", "left_anti")).union(
        cycles.selectExpr("node", "node", "0L")
    )
    return skew_join(entry_paths, cycles.toDF("end", "size"), "end").selectExpr(
        "node", "hops + size - 1", "int(hops + size - 1)", "0L", "hops = 0"
    )


def _shortest_paths(
    origins: DataFrame, get_walks: Callable[[int], DataFrame]
) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to every reachable ``node``, whose origin is ``onward``.

    ``get_walks(n)`` returns the endpoints of walks of exactly n hops. Appending them to all paths of up to n hops
    doubles the search depth. The first distance found for a pair is the shortest, so only new pairs are materialized.
    """
    paths = (
        get_walks(1).join(origins, "origin", "left_semi").withColumn("distance", lit(1))
    )
    paths, frontier_size = materialize_and_count(paths, "paths")
    depth = 1
    while frontier_size:
        prefixes = paths.where("onward IS NOT NULL").selectExpr(
            "origin", "onward AS via", "distance"
        )
        extended = skew_join(
            prefixes,
            get_walks(depth).withColumnRenamed("origin", "via"),
            "via",
            how="inner",
        )
        shortest = extended.groupBy("origin", "node", "onward").agg(
            (F.min("distance") + depth).alias("distance")
        )
        depth *= 2
        frontier_metric = expr(f"count_if(distance = {depth} AND onward IS NOT NULL)")
        new_paths, frontier_size = materialize_and_measure(
            shortest.join(paths, ["origin", "node"], "left_anti"),
            "paths",
            frontier_metric,
        )
        paths = paths.unionByName(new_paths)
    return paths


def _reachability_by_search(
    nodes: DataFrame, get_walks: Callable[[int], DataFrame]
) -> DataFrame:
    """Compute ``reachability`` for the given nodes by enumerating their transitive closures."""
    paths = _shortest_paths(nodes.select("origin").distinct(), get_walks)
    levels = paths.groupBy("origin", "distance").agg(
        F.count("*").alias("nodes"), count_if(isnull("onward")).alias("dead_ends")
    )
    closures = levels.groupBy("origin").agg(
        F.sum("nodes").alias("nodes"),
        F.sum("dead_ends").alias("dead_ends"),
        F.max("distance").alias("farthest"),
        max_by("nodes", "distance").alias("farthest_nodes"),
    )
    # A node on a cycle appears in its own closure, so exclude it from both the count and the depth.
    cycle_lengths = paths.where("origin = onward").selectExpr(
        "node", "distance AS way_back"
    )
    return skew_join(
        nodes.join(cycle_lengths, "node", "left"), closures, "origin"
    ).selectExpr(
        "node",
        "coalesce(nodes, 0) - int(way_back IS NOT NULL) AS reached",
        "coalesce(farthest, 0) - IF(way_back = farthest AND farthest_nodes = 1, 1, 0) AS depth",
        "coalesce(dead_ends, 0) AS dead_ends",
        "way_back IS NOT NULL AS in_loop",
    )


def reachability(adjacency: DataFrame) -> DataFrame:
    """Compute reachability statistics from an adjacency list of ``node`` and its sorted array of ``targets``.

    Returns ``node``, ``reached`` (number of other reachable nodes), ``depth`` (distance to the farthest one),
    ``dead_ends`` (number of reachable nodes with no input row) and ``in_loop``. For a node with one target, the
    chain length is added to the statistics of the node or simple cycle where the chain ends. A full search runs only
    from branching nodes and from chains that end at a branching node on a cycle. Nodes with identical targets share
    an origin, so a provider's millions of customers need only one search.
    """
    nodes = materialize(
        adjacency.withColumn("origin", unhex(sha2(to_json("targets"), 256))), "nodes"
    )

    @cache
    def get_walks(length: int) -> DataFrame:
        if length == 1:
            edges = (
                nodes.drop("node")
                .distinct()
                .selectExpr("origin", "explode(targets) AS node")
            )
            walks = edges.join(
                nodes.selectExpr("node", "origin AS onward"), "node", "left"
            )
        else:
            half_walks = get_walks(length // 2)
            midpoints = (
                half_walks.where("onward IS NOT NULL")
                .selectExpr("origin", "onward AS via")
                .distinct()
            )
            walks = skew_join(
                midpoints,
                half_walks.withColumnRenamed("origin", "via"),
                "via",
                how="inner",
            )
        return materialize(walks.select("origin", "node", "onward").distinct(), "walks")

    branch_stats = materialize(
        _reachability_by_search(nodes.where("size(targets) != 1"), get_walks), "forks"
    )
    pointers = nodes.where("size(targets) = 1").selectExpr(
        "node", "targets[0] AS target"
    )
    chains = skew_join(
        follow_pointers(pointers), branch_stats.withColumnRenamed("node", "end"), "end"
    )
    chain_ends, nonterminating_count = materialize_and_measure(
        chains, "chains", count_if(isnull("end"))
    )
    chain_stats = chain_ends.where(
        "end IS NOT NULL AND in_loop IS NOT TRUE"
    ).selectExpr(
        "node",
        "hops + nvl(reached, 0)",
        "int(hops + nvl(depth, 0))",
        "nvl(dead_ends, 1)",
        "false",
    )
    nodes_to_search = nodes.join(chain_ends.where("in_loop"), "node", "left_semi")
    stats = branch_stats.union(chain_stats).union(
        _reachability_by_search(nodes_to_search, get_walks)
    )
    if not nonterminating_count:
        return stats
    return stats.union(
        _cycle_reachability(
            pointers.join(chain_ends.where("end IS NULL"), "node", "left_semi")
        )
    )


def label_connected_components(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> np.ndarray:
    """Label nodes 0 to ``node_count - 1`` with the smallest index in their component. Runs locally within a task."""
    labels = np.arange(node_count)
    while (labels[sources] != labels[targets]).any():
        endpoint_labels = labels[sources], labels[targets]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_local_leaders(edges: pd.DataFrame, iteration: int) -> pd.DataFrame:
    """Map each ``node`` to its ``leader``, the node with the lowest ``rank`` (a hash) connected to it by ``edges``."""
    endpoint_codes, nodes = pd.factorize(np.concatenate([edges["src"], edges["dst"]]))
    ranks = pd.util.hash_array(
        nodes, hash_key=f"{iteration:016d}", categorize=False
    ).view(np.int64)
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    leader_indices = label_connected_components(
        *np.argsort(rank_order)[endpoint_codes].reshape(2, -1), len(nodes)
    )
    return pd.DataFrame(
        {"node": nodes, "rank": ranks[leader_indices], "leader": nodes[leader_indices]}
    )


def _contract_components(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to a ``component``, the lowest-ranked of its local leaders across all partitions."""

    def find_candidate_leaders(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            yield _find_local_leaders(pd.concat(buffered), iteration)

    candidates = edges.mapInPandas(
        find_candidate_leaders, "node string, rank long, leader string"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("rank", "leader"))["leader"].alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``src``, ``dst``) with a representative of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): merging each node into its lowest-hash
    neighbour shrinks any graph, including long chains, by a constant fraction per iteration. Each task also
    contracts whole local components rather than just neighbours, which avoids many final iterations on a
    small graph. Nodes with only self-loops are omitted.
    """
    mappings = []
    for iteration in count():
        canonical_edges = edges.where("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, edge_count = materialize_and_count(canonical_edges.distinct(), "edges")
        if not edge_count:
            break
        mapping = materialize(_contract_components(edges, iteration), "merged")
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(mapping.toDF(endpoint, "component"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = skew_join(mapping, components.toDF("component", "final"), "component")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``node`` within ``max_distance`` hops of a source, with its nearest ``source`` and ``distance``.

    Ties go to the smallest source. Two nodes are adjacent if they share a ``hub`` in ``memberships``. The
    breadth-first search traverses the hubs, so it never enumerates pairs of members.
    """
    memberships = materialize(memberships, "memberships")
    visited = frontier = materialize(
        sources.selectExpr("node", "0 AS distance", "node AS source"), "frontier"
    )
    for distance in range(1, max_distance + 1):
        hubs = (
            memberships.join(frontier, "node")
            .groupBy("hub")
            .agg(F.min("source").alias("source"))
        )
        members = skew_join(memberships, hubs, "hub", how="inner").groupBy("node")
        candidates = members.agg(
            lit(distance).alias("distance"), F.min("source").alias("source")
        )
        frontier, frontier_size = materialize_and_count(
            candidates.join(visited, "node", "left_anti"), "frontier"
        )
        if not frontier_size:
            break
        visited = visited.union(frontier)
    return visited


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the sparse PageRank transition matrix, where ``share`` is the weight from ``src`` to ``dst``.

    A null ``src`` or ``dst`` represents the shared base score; a named node represents its score above that base.
    """
    sources = nodes.selectExpr(
        "node AS src", f"try_divide({damping}D, out_degree) AS share", "in_degree"
    )
    edge_weights = edges.join(sources, "src")
    teleport_share = f"IF(out_degree = 0, 1, 1 - {damping}D) / {node_count}"
    teleport_weights = nodes.selectExpr(
        "node AS src", "NULL AS dst", f"{teleport_share} AS share", "in_degree"
    )
    # Every node propagates the base score. Nodes with incoming edges also propagate their score above the base.
    source_keys = explode(expr("IF(in_degree > 0, array(NULL, src), array(NULL))"))
    transitions = edge_weights.unionByName(teleport_weights).withColumn(
        "src", source_keys
    )
    return transitions.groupBy("src", "dst").agg(F.sum("share").alias("share"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s ``in_degree`` and PageRank ``score`` from distinct directed edges (``src``, ``dst``).

    Scores start uniform, and dangling nodes distribute their score over all nodes. Each score is a base score
    shared by all nodes plus contributions from incoming edges. Most nodes have no incoming edges and so only the
    base score. Their outgoing edges are aggregated once, and only the other nodes take part in the iterations.
    """
    edges = materialize(edges, "edges")
    endpoints = (
        edges.selectExpr("src AS node", "1 AS leaving")
        .union(edges.selectExpr("dst", "0"))
        .groupBy("node")
    )
    degrees = endpoints.agg(
        expr("sum(leaving) AS out_degree"), expr("sum(1 - leaving) AS in_degree")
    )
    nodes, node_count = materialize_and_count(degrees, "nodes")
    if not node_count:
        return nodes.selectExpr("node", "in_degree", "0D AS score")

    transitions = materialize(
        _build_transition_matrix(edges, nodes, node_count, damping), "flows"
    )
    scores = edges.sparkSession.range(1).selectExpr(
        "string(NULL) AS holder", f"1 / {node_count} AS value"
    )
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            allow_skew_split(scores, "holder"), expr("src <=> holder")
        )
        scores = contributions.groupBy(expr("dst AS holder")).agg(
            expr("sum(share * value) AS value")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores, "values")
    base_score = scores.where("holder IS NULL").agg(F.sum("value")).scalar()
    scored = nodes.join(scores.toDF("node", "surplus"), "node", "left")
    return scored.select(
        "node", "in_degree", (base_score + coalesce("surplus", lit(0.0))).alias("score")
    )
