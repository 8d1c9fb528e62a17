import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    fail_first_attempt,
    collect_rows,
    read_table_rows,
)
from zonesift.llm.embedding_dedup import (
    LowRecallError,
    _true_links,
    _merge_shard_graphs,
    cluster_embeddings,
)
from zonesift.llm.queries import embedding_duplicates
from zonesift.llm.vector_graph import ShardGraph, build_pruned_edges
from zonesift.llm.vector_shards import (
    _assign_subshards,
    _plan_split,
    assign_overlapping_shards,
)

COLUMNS = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_cluster(rng: np.random.Generator, count: int, spread: float) -> np.ndarray:
    return l2_normalize(rng.normal(size=32)) + spread * l2_normalize(
        rng.normal(size=(count, 32))
    )


def make_arc(count: int, step: float) -> np.ndarray:
    angles = np.arange(count) * step
    return np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))


def make_uneven_cluster(
    rng: np.random.Generator, core_size: int, num_pairs: int
) -> np.ndarray:
    """Generate copies of one vector with varying noise, plus outlying pairs that match only each other."""
    centre = l2_normalize(rng.normal(size=256))
    core_vectors = centre + rng.uniform(0, 0.4, (core_size, 1)) * l2_normalize(
        rng.normal(size=(core_size, 256))
    )
    pair_centres = centre + 0.22 * l2_normalize(rng.normal(size=(num_pairs, 256)))
    offsets = 0.09 * l2_normalize(rng.normal(size=(num_pairs, 256)))
    return rng.permutation(
        np.vstack([core_vectors, pair_centres + offsets, pair_centres - offsets])
    )


def reference_clusters(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    component_ids = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in enumerate(adjacency.sum(axis=1))
    ]


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        COLUMNS,
        zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True),
    )


def test_pruning_drops_edges_covered_by_closer_neighbour():
    candidates, keep_mask, _ = build_pruned_edges(make_arc(9, 0.01))
    assert candidates[0].tolist() == [1, 2, 3, 4, 5, 6, 7, 8]
    assert sorted(candidates[4][keep_mask[4]]) == [3, 5]


def test_graph_search_from_medoid_finds_neighbours_without_hint():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(1500, 32)))
    candidates, keep_mask, _ = build_pruned_edges(vectors)
    graph = ShardGraph(vectors, np.nonzero(keep_mask)[0], candidates[keep_mask])
    queries = l2_normalize(
        vectors[:300] + 0.1 * l2_normalize(rng.normal(size=(300, 32)))
    )
    assert (
        graph.in_range(queries, np.full(300, graph.medoid), 0.98).diagonal().mean()
        >= 0.95
    )


def test_shard_size_is_bounded_for_single_dense_cluster(spark):
    rows = [
        ("s", node_id, 1, vector)
        for node_id, vector in enumerate(
            np.outer(np.arange(1, 301), [1.0, 0.0]).tolist()
        )
    ]
    points_df = table(
        spark, "space string, node long, copies long, vector array<double>", rows
    )
    assignments_df = assign_overlapping_shards(points_df, 64, 2)
    assert (
        max(count for _, count in assignments_df.groupBy("shard").count().collect())
        <= 64
    )
    assert collect_rows(assignments_df.filter("is_home"), "node") == [
        (node_id,) for node_id in range(300)
    ]


def test_links_across_many_shards_match_brute_force(spark):
    rng = np.random.default_rng(2)
    dense_cluster = make_cluster(rng, 500, 0.12)
    pairs = [make_cluster(rng, 2, rng.uniform(0.1, 0.17)) for _ in range(200)]
    vectors = rng.permutation(
        np.vstack(
            [
                dense_cluster,
                dense_cluster[:20],
                *pairs,
                make_arc(25, 0.15),
                rng.normal(size=(600, 32)),
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    clusters_df = cluster_embeddings(
        fail_first_attempt(make_embeddings_df(spark, vectors, labels)), shard_size=256
    )
    actual = np.array(collect_rows(clusters_df, *RESULT_COLUMNS))
    expected = np.array(reference_clusters(vectors, labels))

    assert (actual[:, 1] <= expected[:, 1]).all()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all()
    for degree_mask in (expected[:, 1] > 100, expected[:, 1] <= 100):
        assert actual[degree_mask, 1].sum() >= 0.95 * expected[degree_mask, 1].sum()
    assert clusters_df.first().audited_recall == pytest.approx(
        actual[:, 1].sum() / expected[:, 1].sum(), abs=0.02
    )


def test_isolated_pairs_in_unsplittable_cluster_match_brute_force(spark):
    vectors = make_uneven_cluster(np.random.default_rng(4), 800, 50)
    labels = np.zeros(900, int)
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, vectors, labels), shard_size=256
    )
    assert collect_rows(clusters_df, *RESULT_COLUMNS) == reference_clusters(
        vectors, labels
    )


def test_dense_cluster_is_split_spatially_with_graph_per_subshard(spark):
    vectors = make_uneven_cluster(np.random.default_rng(4), 800, 50)
    rows = [
        ("s", node_id, 1, vector) for node_id, vector in enumerate(vectors.tolist())
    ]
    points_df = table(
        spark, "space string, node long, copies long, vector array<double>", rows
    )
    graph = (
        _merge_shard_graphs(assign_overlapping_shards(points_df, 256, 2), 0.98)
        .filter("region != shard")
        .collect()
    )
    nodes_by_shard = {
        shard: {row.node for row in graph if row.shard == shard}
        for shard in {row.shard for row in graph}
    }
    assert len(nodes_by_shard) > 1
    assert all(nodes_by_shard[row.shard] & {*row.neighbours} for row in graph)


def test_subshards_are_range_partitioned_along_principal_axis():
    vectors = make_arc(400, 1e-4) + 1e-4 * np.random.default_rng(7).normal(
        size=(400, 32)
    )
    settings = {"shard": ["s"] * 400, "wanted": [4] * 400, "dense": [True] * 400}
    members = pa.table(
        {"node": range(400), "draw": range(400), "vector": vectors.tolist()} | settings
    )
    assignments = _assign_subshards(
        members, _plan_split(members).append_column("dense", [[True]])
    )
    primary_subshards = np.array([subshards[0] for subshards in assignments])
    assert np.bincount(primary_subshards).tolist() == [100] * 4
    assert abs(np.corrcoef(primary_subshards, np.arange(400) // 100)[0, 1]) > 0.98
    assert sorted(map(len, assignments))[-3:] == [1, 4, 4]


def test_skips_recall_audit_when_min_recall_is_none(spark, monkeypatch):
    monkeypatch.delattr("zonesift.llm.embedding_dedup._true_links")
    vectors = make_arc(20, 0.15)
    labels = np.zeros(20, int)
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, vectors, labels), min_recall=None
    )
    assert collect_rows(clusters_df) == [
        (*row, None) for row in reference_clusters(vectors, labels)
    ]


def test_raises_when_recall_stays_below_minimum(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack([make_cluster(rng, 2, 0.6) for _ in range(100)])
    with pytest.raises(LowRecallError, match="the audit found only"):
        cluster_embeddings(
            make_embeddings_df(spark, vectors, np.zeros(200, int)),
            0.3,
            shard_size=100,
            overlaps=(1,),
        )


def test_audit_detects_missed_pairs_despite_large_cluster(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [make_cluster(rng, 300, 0.05), *(make_cluster(rng, 2, 0.05) for _ in range(10))]
    )
    labels = np.zeros(len(vectors), int)
    expected = reference_clusters(vectors, labels)
    matches_df = table(
        spark,
        "node long, links long, leader long",
        [(row[0], int(row[1]), row[2]) for row in expected],
    )
    # The first search finds the entire large cluster but none of the pairs.
    search_results = iter([matches_df.filter("node < 300"), matches_df])
    monkeypatch.setattr(
        "zonesift.llm.embedding_dedup._search", lambda *_: next(search_results)
    )
    assert (
        collect_rows(
            cluster_embeddings(make_embeddings_df(spark, vectors, labels)),
            *RESULT_COLUMNS
        )
        == expected
    )


def test_audit_sample_scales_with_table_size(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.vstack(
        [*(make_cluster(rng, 2, 0.05) for _ in range(50)), rng.normal(size=(500, 32))]
    )
    empty_df = table(spark, "node long, links long, leader long", [])
    monkeypatch.setattr("zonesift.llm.embedding_dedup._search", lambda *_: empty_df)
    with pytest.raises(LowRecallError, match="the audit found only 0.0%"):
        cluster_embeddings(
            make_embeddings_df(spark, vectors, np.zeros(600, int)),
            overlaps=(2,),
            audit_size=0,
        )


def test_audit_counts_each_link_once_across_tiles(spark):
    vectors = make_arc(60, 0.05)
    rows = [
        ("s", node_id, 2, vector) for node_id, vector in enumerate(vectors.tolist())
    ]
    points_df = table(
        spark, "space string, node long, copies long, vector array<double>", rows
    )
    expected = [
        (node_id, 2 * n_links, n_links)
        for node_id, n_links, *_ in reference_clusters(vectors, np.zeros(60, int))[::3]
    ]
    assert (
        collect_rows(_true_links(points_df, expr("node % 3 = 0"), 0.98, 4)) == expected
    )


def test_recall_is_null_when_no_links_are_audited(spark):
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, np.eye(3), np.zeros(3, int))
    )
    assert [row.audited_recall for row in clusters_df.collect()] == [None] * 3


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        *[(30, [1.0, 0.0], 1)] * 2,
        (31, [1.0, 0.0], 1),
        (32, [1e300, 0.0], 1),
    ]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(table(spark, COLUMNS, rows), "node space vector kept"),
        threshold=1.0,
    )
    expected_duplicates = [
        (None, 0, None, True),
        *[(30, 2, 30, True)] * 2,
        (31, 2, 30, False),
        (32, 2, 30, False),
    ]
    assert_same_rows(
        clusters_df.select(*RESULT_COLUMNS), expected_singletons + expected_duplicates
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, COLUMNS, [])).collect() == []


def test_matches_brute_force_on_sample_embeddings(spark):
    sf_dir = sample_data_dir("sf0.01")
    rows = read_table_rows(sf_dir, "embeddings")
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert collect_rows(
        embedding_duplicates(spark, sf_dir), *RESULT_COLUMNS
    ) == reference_clusters(vectors, labels)
