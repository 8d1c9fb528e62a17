"""Partition vectors into overlapping shards, each small enough for one task.

Oversized shards are split with k-means, assigning each vector to several of its nearest centroids. This repeats until
every shard fits. Centroids are fitted on a bounded sample of the shard, but every vector is assigned.

A shard that clustering barely shrinks is treated as dense and split into equal-sized slabs along its first principal
component. The slabs share the shard's most central vectors, which are close to all others and keep each slab's graph
connected. Linked vectors can be more than a slab's width apart, so the slabs remain one region, and a search that
enters the region traverses all of their graphs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonesift.llm.rows import explode_salt_buckets, salt_bucket_count, salt_bucket
from zonesift.llm.vector_graph import normalize_vectors
from zonesift.operators.joins import skew_join
from zonesift.sources.scratch import materialize, materialize_and_count

SAMPLES_PER_CENTROID = 32
MAX_CENTROIDS = 512

_KMEANS_ITERATIONS = 6
_ASSIGN_BATCH_SIZE = 4096
# New shards target the size limit divided by this factor, because cluster sizes are skewed.
_HEADROOM = 3
_SLAB_OVERLAP = 2

_VECTOR_TYPE = pa.list_(pa.float64())
_SPLIT_PLAN_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "centres": _VECTOR_TYPE,
        "borders": _VECTOR_TYPE,
        "shared": pa.list_(pa.int64()),
    }
)


def _centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return vectors @ centroids.T - (centroids**2).sum(axis=1) / 2


def _project_with_jitter(members: pa.Table, direction: np.ndarray) -> np.ndarray:
    """Project each member onto ``direction``, adding a tiny jitter from its ``draw`` hash to break ties."""
    return (
        normalize_vectors(members["vector"]) @ direction
        + members["draw"].to_numpy() / 2.0**90
    )


def _fit_centroids(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = vectors[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _centroid_scores(vectors, centroids).argmax(axis=1)
        for label in np.unique(labels):
            centroids[label] = vectors[labels == label].mean(axis=0)
    return centroids


def _plan_split(sample: pa.Table) -> pa.Table:
    """Return a shard's cluster ``centres`` or, if it is dense, a split axis, slab ``borders`` and ``shared`` nodes."""
    sample = sample.sort_by([("draw", "ascending"), ("node", "ascending")])
    vectors = normalize_vectors(sample["vector"])
    num_subshards = sample["wanted"][0].as_py()
    if not sample["dense"][0].as_py():
        return pa.table(
            [
                sample["shard"][:1],
                [_fit_centroids(vectors, num_subshards).ravel()],
                [None],
                [None],
            ],
            schema=_SPLIT_PLAN_SCHEMA,
        )
    centred = vectors - vectors.mean(axis=0)
    principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    boundaries = np.quantile(
        _project_with_jitter(sample, principal_axis),
        np.arange(1, num_subshards) / num_subshards,
    )
    central_nodes = sample["node"].to_numpy()[
        (centred**2).sum(axis=1).argsort()[:_SLAB_OVERLAP]
    ]
    return pa.table(
        [sample["shard"][:1], [principal_axis], [boundaries], [central_nodes]],
        schema=_SPLIT_PLAN_SCHEMA,
    )


def _assign_subshards(members: pa.Table, plan: pa.Table) -> list:
    """Return the subshards assigned to each member, with its primary subshard first."""
    centroids = plan["centres"][0].values.to_numpy()
    if not plan["dense"][0].as_py():
        vectors = normalize_vectors(members["vector"])
        scores = _centroid_scores(vectors, centroids.reshape(-1, vectors.shape[1]))
        return [*np.argsort(-scores, axis=1)[:, : plan["overlap"][0].as_py()]]
    boundaries = plan["borders"][0].values.to_numpy()
    shared_nodes = plan["shared"][0].as_py()
    primary_slabs = boundaries.searchsorted(_project_with_jitter(members, centroids))
    slabs = np.arange(len(boundaries) + 1)
    shared_mask = np.isin(members["node"], shared_nodes)
    return [
        np.roll(slabs, -slab) if is_shared else [slab]
        for slab, is_shared in zip(primary_slabs, shared_mask, strict=True)
    ]


def _split_oversized_shards(members: DataFrame, oversized: DataFrame) -> DataFrame:
    """Explode each member of an oversized shard into one row per subshard. Only the first can keep ``is_home``."""

    def assign_bucket(bucket: pa.Table, plan: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("node")
        return bucket.append_column(
            "parts",
            pa.array(
                _assign_subshards(bucket, plan) if len(bucket) else [],
                pa.list_(pa.int64()),
            ),
        )

    hashed_members = skew_join(members, oversized, "shard", how="inner").withColumn(
        "draw", xxhash64("node", "shard")
    )
    sample = hashed_members.where(f"pmod(draw, size) < {SAMPLES_PER_CENTROID} * wanted")
    split_plans = sample.groupBy("shard").applyInArrow(
        _plan_split, from_arrow_schema(_SPLIT_PLAN_SCHEMA)
    )
    salted_plans = materialize(oversized.join(split_plans, "shard"), "cuts").withColumn(
        "lane", explode_salt_buckets("lanes")
    )
    salted_members = hashed_members.withColumn("lane", salt_bucket("lanes", "node"))
    cogrouped = salted_members.groupBy("shard", "lane").cogroup(
        salted_plans.groupBy("shard", "lane")
    )
    assigned = cogrouped.applyInArrow(
        assign_bucket,
        salted_members.withColumn("parts", expr("array(0L)")).schema.toNullable(),
    )
    return assigned.select("*", posexplode("parts").alias("choice", "part")).selectExpr(
        "concat(shard, '/', part) AS shard",
        "IF(dense, region, concat(shard, '/', part)) AS region",
        "node",
        "copies",
        "vector",
        "is_home AND choice = 0 AS is_home",
        "size AS parent_size",
    )


def assign_overlapping_shards(
    points: DataFrame, shard_size: int, overlap: int
) -> DataFrame:
    """Assign points (``space``, ``node``, ``copies``, ``vector``) to per-space shards of at most ``shard_size`` rows.

    Returns one row per point and ``shard``, with ``is_home`` set on exactly one row per point. A shard that clustering
    barely shrank is split into slabs instead and becomes their common ``region``. Every other shard is its own region.
    """
    members = points.selectExpr(
        "space AS shard",
        "node",
        "copies",
        "vector",
        "true AS is_home",
        "bigint(NULL) AS parent_size",
    ).withColumn("region", col("shard"))
    finalized = members.limit(0)
    while True:
        sizes = members.groupBy("shard", "region", "parent_size").agg(
            count("*").alias("size")
        )
        is_dense = expr(
            "region != shard OR coalesce(4 * size > 3 * parent_size, false)"
        )
        required_capacity = col("size") * when(is_dense, 2).otherwise(
            overlap * _HEADROOM
        )
        plans = sizes.where(col("size") > shard_size).select(
            "shard",
            "size",
            least(
                salt_bucket_count(required_capacity, shard_size), lit(MAX_CENTROIDS)
            ).alias("wanted"),
            salt_bucket_count("size", _ASSIGN_BATCH_SIZE).alias("lanes"),
            is_dense.alias("dense"),
            lit(overlap).alias("overlap"),
        )
        oversized, num_oversized = materialize_and_count(plans, "oversized")
        if not num_oversized:
            return finalized.unionByName(members).drop("parent_size")
        finalized = finalized.unionByName(
            skew_join(members, oversized, "shard", how="left_anti")
        )
        members = materialize(_split_oversized_shards(members, oversized), "shards")
