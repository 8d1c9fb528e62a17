"""Connected components of a graph with integer node ids, each labelled with its minimum id.

Each task finds the local components of a bounded number of edges and proposes a leader for every node. When tasks
propose different leaders for a node, those leaders are connected in the next iteration. The edge count never grows,
and leaders are chosen by a new hash in each iteration, so long chains contract as efficiently as star graphs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from zonesift.llm.arrays import coalesce_batches
from zonesift.operators.graphs import label_connected_components
from zonesift.operators.joins import skew_join
from zonesift.sources.scratch import materialize_and_count, materialize_and_measure

EDGES_PER_TASK = 200_000


def _propose_leaders(
    edges: DataFrame, iteration: int, edges_per_task: int
) -> DataFrame:
    """Return the proposed ``leaders`` of each ``node``, sorted by rank, and the minimum id seen so far as ``least``."""

    def propose_for_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edge_batch in coalesce_batches(
            (batch[0] for batch in batches), 3 * edges_per_task
        ):
            sources, targets, edge_min_ids = (
                edge_batch.flatten().to_numpy().reshape(-1, 3).T
            )
            endpoints = np.concatenate([sources, targets])
            # This hash is bijective on integers, so node ids cannot collide.
            hashes = pd.util.hash_array(
                pd.util.hash_array(endpoints) + np.uint64(iteration)
            ).view(np.int64)
            ranks, first_indices, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            leaders = label_connected_components(*inverse.reshape(2, -1), len(ranks))
            min_ids = nodes.copy()
            np.minimum.at(min_ids, leaders[inverse[: len(sources)]], edge_min_ids)
            leader_columns = {
                "rank": ranks[leaders],
                "leader": nodes[leaders],
                "least": min_ids[leaders],
            }
            yield pa.record_batch({"node": nodes} | leader_columns)

    packed_edges = edges.selectExpr("array(src, dst, least) AS link")
    proposals = packed_edges.mapInArrow(
        propose_for_partition, "node long, rank long, leader long, least long"
    )
    leaders = expr("sort_array(collect_set(struct(rank, leader))).leader AS leaders")
    return proposals.groupBy("node").agg(leaders, F.min("least").alias("least"))


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` in the edge list (``src``, ``dst``) with the minimum id in its ``component``.

    Ids must not be null. Nodes that only have self-loops are omitted.
    """
    valid_edges = edges.where("src != dst").selectExpr(
        "src", "dst", "least(src, dst) AS least"
    )
    (edges, edge_count), mappings = materialize_and_count(valid_edges, "links"), []
    while edge_count:
        proposals = _propose_leaders(
            edges.coalesce(math.ceil(edge_count / edges_per_task)),
            len(mappings),
            edges_per_task,
        )
        proposals, edge_count = materialize_and_measure(
            proposals, "offers", F.sum(size("leaders") - 1)
        )
        mappings.append(proposals.selectExpr("node", "leaders[0] AS leader", "least"))
        edges = proposals.selectExpr(
            "leaders[0] AS src",
            "explode(slice(leaders, 2, size(leaders))) AS dst",
            "least",
        )

    components = edges.selectExpr("src AS node", "least AS component").limit(0)
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, components.withColumnRenamed("node", "leader"), "leader"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, least) AS component"
        )
    return components
