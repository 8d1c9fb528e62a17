"""Compare each graph algorithm with a reference implementation on graphs with long chains, cycles and hubs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_rows,
    settings,
)
from zonesift.operators import graphs
from zonesift.queries import hosting


def chain_edges(prefix: str, length: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{i:04d}" for i in range(length + 1)))


def random_edges(num_nodes: int, max_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(1)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
            for _ in range(max_edges)
        }
    )


def build_adjacency(edges: list[tuple[str, str]]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return dict(adjacency)


def shortest_distances(start: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    """Return the shortest distance to each node reachable from `start` in one or more hops."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for node in frontier for target in adjacency.get(node, ())
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_follow_pointers_resolves_terminal_nodes_and_detects_cycles(spark):
    pointers = dict(
        random_edges(40, 40)
        + chain_edges("c", 70)
        + chain_edges("l", 9)
        + [("l0009", "l0003"), ("self", "self")]
    )
    expected = []
    for node in pointers:
        distances = shortest_distances(
            node, {source: {target} for source, target in pointers.items()}
        )
        terminals = [
            (end, hops) for end, hops in distances.items() if end not in pointers
        ]
        expected.append((node, *(terminals[0] if terminals else (None, None))))
    assert_same_rows(
        graphs.follow_pointers(make_df(spark, "node target", pointers.items())),
        expected,
    )


def test_reachability_counts_each_node_once_at_shortest_distance(spark):
    customer_edges = [(f"customer{i}", "n1") for i in range(5)]
    cycle_edges = [
        ("self", "self"),
        *chain_edges("l", 3),
        ("l0003", "l0000"),
        ("tail", "l0002"),
        ("to self", "self"),
    ]
    adjacency = build_adjacency(
        random_edges(30, 40) + chain_edges("c", 20) + cycle_edges + customer_edges
    ) | {"alone": set()}
    expected = []
    for node in adjacency:
        distances = shortest_distances(node, adjacency)
        in_cycle = distances.pop(node, None) is not None
        dangling_count = len(distances.keys() - adjacency.keys())
        expected.append(
            (
                node,
                len(distances),
                max(distances.values(), default=0),
                dangling_count,
                in_cycle,
            )
        )
    rows = [(node, sorted(targets)) for node, targets in adjacency.items()]
    assert_same_rows(
        graphs.reachability(
            spark.createDataFrame(rows, "node string, targets array<string>")
        ),
        expected,
    )


def test_reachability_handles_long_chain_without_enumerating_pairs(spark):
    adjacency_df = spark.range(20_000).selectExpr(
        "string(id) AS node", "array(string(id + 1)) AS targets"
    )
    result_df = graphs.reachability(
        adjacency_df.union(spark.sql("SELECT 'fork', array('19980', '19990')"))
    )
    expected = [(str(i), 20_000 - i, 20_000 - i, 1, False) for i in range(20_000)]
    assert_same_rows(result_df, [*expected, ("fork", 21, 11, 1, False)])


def test_reachability_handles_long_cycle_with_tail_without_enumerating_pairs(spark):
    tail_length, num_nodes = 100, 20_000
    next_node_expr = f"IF(id + 1 < {num_nodes}, id + 1, {tail_length})"
    adjacency_df = spark.range(num_nodes).selectExpr(
        "string(id) AS node", f"array(string({next_node_expr})) AS targets"
    )
    reachable_counts = [num_nodes - 1 - min(i, tail_length) for i in range(num_nodes)]
    expected = [
        (str(i), count, count, 0, i >= tail_length)
        for i, count in enumerate(reachable_counts)
    ]
    assert_same_rows(graphs.reachability(adjacency_df), expected)


@pytest.mark.parametrize(
    "batch_rows", ["10000", "2"], ids=["edges held at once", "edges seen in parts"]
)
def test_components_contain_exactly_the_connected_nodes(spark, batch_rows):
    edges = (
        random_edges(200, 150)
        + chain_edges("c", 600)
        + [("hub", f"spoke{i}") for i in range(200)]
    )
    edges = [(source, target) for source, target in edges if source != target]
    adjacency = build_adjacency(edges + [(target, source) for source, target in edges])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        rows = graphs.connected_components(
            make_df(spark, "src dst", [*edges, *edges[:9], ("self", "self")])
        ).collect()
    nodes_by_component = build_adjacency(
        [(component, node) for node, component in rows]
    )
    assert len(rows) == len(adjacency)
    assert all(
        nodes == shortest_distances(component, adjacency).keys()
        for component, nodes in nodes_by_component.items()
    )


def test_nearest_sources_breaks_ties_by_smallest_source(spark):
    hubs = {
        "h1": "s2 a",
        "h2": "s1 a",
        "h3": "a b",
        "h4": "b c",
        "h5": "x y",
        "h6": "s2 s3 d",
    }
    memberships_df = make_df(
        spark,
        "node hub",
        [(node, hub) for hub, nodes in hubs.items() for node in nodes.split()],
    )
    result_df = graphs.nearest_sources(
        memberships_df, make_df(spark, "node", ["s1", "s2", "s3", "s4"]), max_distance=2
    )
    source_rows = [(source, 0, source) for source in ("s1", "s2", "s3", "s4")]
    assert collect_rows(result_df) == [
        ("a", 1, "s1"),
        ("b", 2, "s1"),
        ("d", 1, "s2"),
        *source_rows,
    ]


def reference_page_rank(
    edges: list[tuple[str, str]], iterations: int
) -> dict[str, float]:
    adjacency = build_adjacency(edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - adjacency.keys()) / len(nodes)
        )
        for source, target in edges:
            contributions[target] += scores[source] / len(adjacency[source])
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_reference_implementation(spark, iterations):
    edges = random_edges(40, 60) + [(f"customer{i}", "n1") for i in range(30)]
    ranks = graphs.page_rank(
        make_df(spark, "src dst", edges), iterations, 0.85
    ).collect()
    assert {row.node: row.score for row in ranks} == pytest.approx(
        reference_page_rank(edges, iterations), rel=1e-12
    )
    assert all(
        row.in_degree == sum(target == row.node for _, target in edges) for row in ranks
    )


def test_provider_scores_match_page_rank_of_logged_dependencies(spark, odd_folder):
    edges = connect_duckdb(odd_folder).sql(hosting.PROVIDER_DEPENDENCIES_SQL).fetchall()
    scores = {
        row.domain: row.score
        for row in hosting.provider_dependency_rank(spark, odd_folder).collect()
    }
    assert scores == pytest.approx(reference_page_rank(edges, 20), rel=1e-12)
    assert sum(scores.values()) == pytest.approx(1)
