"""Near-duplicate detection for embeddings, using range search over a robust-pruned proximity graph.

Each of many overlapping shards builds a local graph, and a vector's adjacency lists are merged across its shards.
Every vector then queries that graph, one shard per iteration: a greedy search from the medoid, followed by expansion
from the matches in range. If a match has close neighbours in another shard, the search continues there. Tasks return
only counts and one leader per vector, so the pairs in a large duplicate cluster are never materialized as rows.

A dense cluster forms a region of several shards. Its vectors, and any query routed there, search the graphs of all
those shards, in tiles of one shard by one salt bucket ("lane") of queries. Like the number of links, this cost is
quadratic in the size of the cluster.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    sha2,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonesift.llm.arrays import as_lists, offsets_of
from zonesift.llm.components import find_connected_components
from zonesift.llm.rows import (
    explode_salt_buckets,
    salt_bucket_count,
    salt_bucket,
    short_lived_shuffles,
)
from zonesift.llm.vector_graph import (
    ShardGraph,
    iter_row_slices,
    build_pruned_edges,
    search_margin,
    normalize_vectors,
)
from zonesift.llm.vector_shards import assign_overlapping_shards
from zonesift.operators.graphs import label_connected_components
from zonesift.operators.joins import skew_join
from zonesift.sources.scratch import materialize, materialize_and_count

_NEXT_VISITS_TYPE = pa.list_(pa.struct({"region": pa.string(), "entry": pa.int64()}))
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "links": pa.int64(),
        "leader": pa.int64(),
        "onward": _NEXT_VISITS_TYPE,
    }
)
_AUDIT_SAMPLE_MODULUS = 20
# Small clusters are the easiest to miss, and one large cluster would dominate the overall mean recall.
_LOW_DEGREE_THRESHOLD = 8


class LowRecallError(RuntimeError):
    """Raised when audited recall is below the minimum even with the widest search."""


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per id, with its blocking key (``space``) and a ``digest`` of both."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = embeddings.where(
        expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_finite & is_nonzero
    )
    point = expr(
        "min(struct(concat(size(embedding), ':', hex(string(label))) AS space, embedding AS vector))"
    )
    deduplicated = valid_rows.groupBy(expr("bigint(vec_id) AS vec_id")).agg(
        point.alias("point")
    )
    return deduplicated.select(
        "vec_id", "point.*", unhex(sha2(to_json("point"), 256)).alias("digest")
    )


def _merge_shard_graphs(assignments: DataFrame, threshold: float) -> DataFrame:
    """Add each node's ``neighbours``, merged across all of its shards, and its ``exits``.

    A node's exits are its home region, plus any of its regions where it has a close neighbour or that were split into
    multiple shards.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        candidates, keep_mask, max_similarity = build_pruned_edges(
            normalize_vectors(shard["vector"])
        )
        neighbours = as_lists(
            offsets_of(keep_mask.sum(axis=1)),
            shard["node"].to_numpy()[candidates[keep_mask]],
        )
        is_split_region = shard["region"][0] != shard["shard"][0]
        is_exit = (
            shard["is_home"].to_numpy()
            | (max_similarity >= search_margin(threshold))
            | is_split_region
        )
        return pa.table(
            dict(
                region=shard["region"],
                node=shard["node"],
                neighbours=neighbours,
                is_exit=is_exit,
            )
        )

    schema = "region string, node long, neighbours array<long>, is_exit boolean"
    adjacency_lists = assignments.groupBy("shard").applyInArrow(
        build_shard_graph, schema
    )
    merged = adjacency_lists.groupBy("node").agg(
        expr(
            "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
        ),
        expr("collect_set(region) FILTER (WHERE is_exit) AS exits"),
    )
    return assignments.join(merged, "node")


def _find_next_visits(
    in_range: np.ndarray, shard: pa.Table
) -> list[list[tuple[str, int]]]:
    """For each query, return the other regions reachable from its matches, each with one match as the entry point."""
    nodes = shard["node"].to_numpy()
    parent_rows = pc.list_parent_indices(shard["exits"]).to_numpy()
    regions, exit_region_ids = np.unique(
        pc.list_flatten(shard["exits"]).to_numpy(), return_inverse=True
    )
    visits = [[] for _ in in_range]
    for region_id in np.flatnonzero(regions != shard["region"][0].as_py()):
        exit_rows = parent_rows[exit_region_ids == region_id]
        for query in np.flatnonzero(in_range[:, exit_rows].any(axis=1)):
            visits[query].append(
                (
                    regions[region_id],
                    nodes[exit_rows[in_range[query, exit_rows].argmax()]],
                )
            )
    return visits


def _range_search_mask(
    queries: pa.Table, shard: pa.Table, threshold: float
) -> np.ndarray:
    """Return a mask of the shard vectors found in range of each query. The shard must be sorted by node."""
    query_vectors = normalize_vectors(queries["vector"])
    shard_vectors = normalize_vectors(shard["vector"])
    targets = (
        pc.index_in(pc.list_flatten(shard["neighbours"]), shard["node"])
        .fill_null(-1)
        .to_numpy()
    )
    sources = pc.list_parent_indices(shard["neighbours"]).to_numpy()
    graph = ShardGraph(shard_vectors, sources[targets >= 0], targets[targets >= 0])
    entry_points = pc.index_in(queries["entry"], shard["node"]).fill_null(
        int(graph.medoid)
    )
    return graph.in_range(query_vectors, entry_points.to_numpy(), threshold)


def _search_shard(queries: pa.Table, shard: pa.Table, threshold: float) -> pa.Table:
    """Search one shard. Each link is counted once: from the smaller node id, in the home shard of the larger."""
    if not len(queries):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node").combine_chunks()
    nodes = shard["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    in_range = _range_search_mask(queries, shard, threshold)

    src, dst = np.nonzero(
        in_range & shard["is_home"].to_numpy() & (query_ids[:, None] < nodes)
    )
    ids = np.concatenate([query_ids, nodes])
    copies = np.concatenate([queries["copies"].to_numpy(), shard["copies"].to_numpy()])
    dst += len(query_ids)
    links = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    next_visits = _find_next_visits(in_range, shard) + [[]] * len(nodes)
    results = pa.table(
        [
            ids,
            links.astype(int),
            ids[label_connected_components(src, dst, len(ids))],
            next_visits,
        ],
        schema=_SEARCH_RESULT_SCHEMA,
    )
    return results.filter((links > 0) | [*map(bool, next_visits)])


def _search(graph: DataFrame, threshold: float, bucket_size: int) -> DataFrame:
    """Run the range search for all nodes, routing queries to unvisited regions until the frontier is empty."""
    points = graph.where("is_home")
    shards = graph.select("region", "shard").distinct()
    frontier = visited = points.select(
        "node", explode("exits").alias("region"), col("node").alias("entry")
    )
    results, pending = [], True
    while pending:
        region_buckets = frontier.groupBy("region").agg(
            salt_bucket_count(F.count("*"), bucket_size).alias("lanes")
        )
        buckets = materialize(shards.join(region_buckets, "region"), "lanes")
        queries = skew_join(
            frontier.join(points.select("node", "copies", "vector"), "node"),
            buckets,
            "region",
        )
        salted = queries.withColumn("lane", salt_bucket("lanes", "node"))
        replicas = graph.join(buckets.drop("region"), "shard").withColumn(
            "lane", explode_salt_buckets("lanes")
        )
        tiles = salted.groupBy("shard", "lane").cogroup(
            replicas.toDF(*replicas.columns).groupBy("shard", "lane")
        )
        matches = tiles.applyInArrow(
            lambda a, b: _search_shard(a, b, threshold),
            from_arrow_schema(_SEARCH_RESULT_SCHEMA),
        )
        results.append(materialize(matches, "findings"))

        next_visits = results[-1].select("node", inline("onward"))
        candidates = next_visits.groupBy("node", "region").agg(
            F.min("entry").alias("entry")
        )
        frontier, pending = materialize_and_count(
            candidates.join(visited, ["node", "region"], "left_anti"), "visits"
        )
        visited = visited.unionByName(frontier)
    return reduce(DataFrame.union, results).drop("onward")


def _true_links(
    points: DataFrame, is_audited: Column, threshold: float, tile_size: int
) -> DataFrame:
    """Count the ground-truth ``links`` and distinct ``partners`` of each audited ``node`` that has any.

    Each audited node is compared by brute force with all points in its space, in tiles of about ``tile_size`` per side.
    """

    def compare_tile(probes: pa.Table, rows: pa.Table) -> pa.Table:
        probe_ids, (links, partners) = probes["node"].to_numpy(), np.zeros(
            (2, len(probes)), int
        )
        if len(probes) and len(rows):
            vectors = normalize_vectors(rows["vector"])
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            for block in iter_row_slices(len(probes), len(rows)):
                in_range = (
                    normalize_vectors(probes["vector"][block]) @ vectors.T >= threshold
                )
                in_range &= probe_ids[block, None] != nodes
                links[block], partners[block] = in_range @ copies, in_range.sum(axis=1)
        return pa.table(
            {"node": probe_ids, "links": links, "partners": partners}
        ).filter(links > 0)

    counts = {"row_lanes": F.count("*"), "probe_lanes": count_if(is_audited)}
    by_space = points.groupBy("space").agg(
        *(
            salt_bucket_count(count, tile_size).alias(name)
            for name, count in counts.items()
        )
    )
    buckets = materialize(by_space.where("probe_lanes > 0"), "lanes")
    with_buckets = skew_join(points.drop("digest"), buckets, "space", how="inner")
    probes = with_buckets.where(is_audited).withColumn(
        "probe_lane", salt_bucket("probe_lanes", "space", "node")
    )
    probes = probes.withColumn("row_lane", explode_salt_buckets("row_lanes"))
    rows = with_buckets.withColumn("row_lane", salt_bucket("row_lanes", "node"))
    rows = rows.withColumn("probe_lane", explode_salt_buckets("probe_lanes"))
    tile_keys = ("space", "probe_lane", "row_lane")
    tiles = probes.groupBy(*tile_keys).cogroup(
        rows.toDF(*rows.columns).groupBy(*tile_keys)
    )
    tile_counts = tiles.applyInArrow(
        compare_tile, "node long, links long, partners long"
    )
    return tile_counts.groupBy("node").agg(
        F.sum("links").alias("links"), F.sum("partners").alias("partners")
    )


def _estimate_recall(true_links: DataFrame, search_results: DataFrame) -> float | None:
    """Return the mean per-node recall over all audited nodes or over the low-degree ones, whichever is lower.

    Returns None if there are no ground-truth links.
    """
    found_links = search_results.groupBy("node").agg(F.sum("links").alias("found"))
    recalls = true_links.join(found_links, "node", "left").selectExpr(
        "partners", "nvl(found, 0) / links AS share"
    )
    return recalls.selectExpr(
        f"least(avg(share), avg(share) FILTER (WHERE partners <= {_LOW_DEGREE_THRESHOLD}))"
    ).first()[0]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    shard_size: int = 2048,
    overlaps: tuple[int, ...] = (2, 3, 4, 8),
    min_recall: float | None = 0.9,
    audit_size: int = 1000,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``threshold``.

    For each input row, returns ``vec_id``, ``n_links`` (the number of other directly linked vectors), ``component_id``
    (the minimum id in its connected component), ``kept`` (whether that id is its own) and ``audited_recall``.

    There are no false positives, and the threshold is inclusive. Links can be missed, so one in 20 distinct vectors,
    or about ``audit_size`` if that is more, is audited by brute force. Recall is the mean fraction of an audited
    vector's links that were found, or the same mean over vectors with at most 8 distinct neighbours if that is lower.
    It is null if the audited vectors link only to exact duplicates, which are never missed. While recall is below
    ``min_recall``, the search is retried with the next value in ``overlaps``: the number of shards a vector is assigned
    to when its shard is split. If the last attempt fails, ``LowRecallError`` is raised, so no result has a lower
    recall. The audit is quadratic in the number of vectors per label. Once it has validated the settings for a type of
    data, pass ``min_recall=None`` to skip it.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null label
    or id; a null id also gives a null component. Vectors of different dimensions are never linked. Rows with duplicate
    ids are all returned but count as one vector, the smallest in sort order. Empty input returns no rows. All other
    columns are ignored, regardless of name.
    """
    if shard_size < 16 * max(overlaps):
        raise ValueError("shards must be much larger than their overlap")
    with short_lived_shuffles(embeddings.sparkSession):
        vectors = materialize(_prepare_vectors(embeddings), "vectors")
        aggs = ("min(vec_id) AS node", "count(*) AS copies", "first(vector) AS vector")
        points, count = materialize_and_count(
            vectors.groupBy("digest", "space").agg(*map(expr, aggs)), "points"
        )
        is_audited, true_links = (
            salt_bucket(lit(count + 1), "node")
            < max(audit_size, count / _AUDIT_SAMPLE_MODULUS),
            None,
        )
        if min_recall is not None:
            true_links = materialize(
                _true_links(points, is_audited, threshold, 4 * shard_size), "audit"
            )
        for overlap in overlaps:
            graph = materialize(
                _merge_shard_graphs(
                    assign_overlapping_shards(points, shard_size, overlap), threshold
                ),
                "graph",
            )
            search_results = _search(graph, threshold, shard_size)
            recall = (
                None
                if true_links is None
                else _estimate_recall(true_links, search_results)
            )
            if recall is None or recall >= min_recall:
                break
        else:
            raise LowRecallError(
                f"the audit found only {recall:.1%} of the links; use larger shards"
            )
        components = find_connected_components(
            search_results.selectExpr("node AS src", "leader AS dst")
        )

    link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
    by_point = points.join(link_counts, "node", "left").join(components, "node", "left")
    clusters = by_point.selectExpr(
        "digest",
        "copies - 1 + nvl(links, 0) AS links",
        "nvl(component, node) AS component",
    )
    by_id = skew_join(vectors.select("vec_id", "digest"), clusters, "digest")
    return skew_join(embeddings.select("vec_id"), by_id, "vec_id").selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "nvl(component, vec_id) AS component_id",
        "nvl(component = vec_id, true) AS kept",
        f"double({'NULL' if recall is None else recall}) AS audited_recall",
    )
