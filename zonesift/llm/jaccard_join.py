"""Near-duplicate document clustering using an exact Jaccard self-join on parity sketches.

Two matching sets differ in few shingles, so their sketches differ in few cells. A sketch has more cells than that,
so by the pigeonhole principle they agree in at least one: joining on cells has no false negatives. The join runs in
four steps, none of which enumerates all pairs within a group of duplicates.

1. Count cell frequencies across all documents. Prune documents with too many unique cells, since they cannot match.
2. Deduplicate the remaining sets, and verify each against the leaders of a few of its cells. This connects almost
   every cluster at linear cost.
3. Find the cells that still span multiple components. Where they span many, sample new leaders for as long as that
   saves more comparisons than it costs. A large cluster missed by the first leaders dominates its cells, so it is
   likely to be sampled.
4. Compare the members of those cells across components only, using a tiled join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from zonesift.llm.arrays import split_batches
from zonesift.llm.components import find_connected_components
from zonesift.llm.parity_sketches import BIT_SKETCH_WORDS, Sketcher, bit_sketch
from zonesift.llm.rows import (
    explode_salt_buckets,
    salt_bucket_count,
    deduplicate_by_key,
    salt_bucket,
    short_lived_shuffles,
    unnest_row,
)
from zonesift.llm.text import text_or_empty
from zonesift.operators.joins import skew_join
from zonesift.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

_PORTION = 2 << 20
_PROBED_CELLS = 8
# The component count up to which a cell is cheap to compare exhaustively, and the number of consecutive unproductive
# rounds after which leader sampling stops.
_FEW_COMPONENTS, _DRAWS_IN_VAIN = 16, 2

_HASHES = pa.list_(pa.int64())
_MEASURES = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "shingles": _HASHES}
)
_SKETCHES = pa.struct(
    {
        "bits": _HASHES,
        "bands": pa.list_(pa.struct({"spare": pa.int32(), "keys": _HASHES})),
    }
)


def _with_unique_cell_counts(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Add an ``unshared`` column with the number of cells unique to the document in each of its bands."""

    @arrow_udf("array<array<long>>")
    def compute_band_keys_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(batches, _PORTION):
            sets = map(sketcher.shingles, chunk.to_pylist())
            keys = [
                [
                    sketcher.keys(shingles, band)
                    for band in sketcher.bands(len(shingles))
                ]
                for shingles in sets
            ]
            yield pa.array(keys, pa.list_(_HASHES))

    doc_bands = texts.select(
        "doc_id",
        posexplode_outer(compute_band_keys_udf("bytes")).alias("visit", "keys"),
    )
    cells = doc_bands.selectExpr("doc_id", "visit", "explode(keys) AS key").groupBy(
        "key"
    )
    cell_stats = cells.agg(
        F.count("*").alias("owners"),
        F.min("doc_id").alias("doc_id"),
        F.min("visit").alias("visit"),
    )
    # Rows with a null `visit` count the documents per id. If an id is duplicated, their cells can't be told apart.
    rows_to_count = (
        cell_stats.where("owners = 1")
        .select("doc_id", "visit")
        .union(texts.selectExpr("doc_id", "NULL"))
    )
    counts_expr = "IF(count_if(visit IS NULL) = 1, array(count_if(visit = 0), count_if(visit = 1)), array(0L, 0L))"
    unique_counts = materialize(
        rows_to_count.groupBy("doc_id").agg(expr(counts_expr).alias("unshared")),
        "unshared",
    )
    return skew_join(texts, unique_counts, "doc_id")


def _compute_shingle_sets(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Compute each document's shingle set ``size``, plus its ``fingerprint`` and ``shingles`` if it could match."""

    def compute_set(text: bytes, unique_counts: list[int] | None) -> tuple:
        shingles = sketcher.shingles(text)
        if any(
            count <= band.may_differ
            for count, band in zip(unique_counts or (), sketcher.bands(len(shingles)))
        ):
            return len(shingles), xxh3_128_digest(shingles), shingles
        return len(shingles), None, None

    @arrow_udf(from_arrow_type(_MEASURES))
    def compute_sets_udf(texts: pa.Array, unique_counts: pa.Array) -> pa.Array:
        rows = zip(texts, unique_counts.to_pylist(), strict=True)
        return pa.array(
            [compute_set(text.as_py(), counts) for text, counts in rows], _MEASURES
        )

    doc_sets = texts.select(
        "doc_id",
        expr("unshared[0] AS oddity"),
        compute_sets_udf("bytes", "unshared").alias("measures"),
    )
    return doc_sets.select("doc_id", "oddity", "measures.*")


def _deduplicate_sets(doc_sets: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Deduplicate the sets that could match and add their sketches. ``node`` is the minimum ``doc_id`` per set."""

    def compute_sketches(shingles: np.ndarray) -> tuple:
        bands = sketcher.bands(len(shingles))
        return bit_sketch(shingles), [
            (b.cells - b.may_differ - 1, sketcher.keys(shingles, b)) for b in bands
        ]

    @arrow_udf(from_arrow_type(_SKETCHES))
    def compute_sketches_udf(sets: pa.Array) -> pa.Array:
        return pa.array(
            [compute_sketches(shingles.values.to_numpy()) for shingles in sets],
            _SKETCHES,
        )

    agg_exprs = (
        "min(doc_id) AS node",
        "min(oddity) AS oddity",
        "first(shingles) AS shingles",
    )
    sets = (
        doc_sets.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(*map(expr, agg_exprs))
    )
    return sets.withColumn("sketches", compute_sketches_udf("shingles")).select(
        *sets.columns, "sketches.*"
    )


def _passes_sketch_filter(percent: int) -> Column:
    """Return whether the structs ``one`` and ``other`` could match, based on their sizes and bit sketches."""
    hamming_distance = " + ".join(
        f"bit_count(one.bits[{word}] ^ other.bits[{word}])"
        for word in range(BIT_SKETCH_WORDS)
    )
    min_difference = f"greatest({hamming_distance}, abs(one.size - other.size))"
    return expr(
        f"{100 + percent} * {min_difference} <= {100 - percent} * (one.size + other.size)"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the node pairs (``src``, ``dst``) whose sets meet the Jaccard similarity threshold."""
    set_struct = struct("size", "bits", "shingles")
    with_src = skew_join(
        pairs.distinct(),
        sets.select("node", set_struct).toDF("src", "one"),
        "src",
        how="inner",
    )
    with_both = skew_join(
        with_src,
        sets.select("node", set_struct).toDF("dst", "other"),
        "dst",
        how="inner",
    )
    intersection_size = "size(array_intersect(one.shingles, other.shingles))"
    is_similar = expr(
        f"{100 + percent}L * {intersection_size} >= {percent} * (one.size + other.size)"
    )
    return with_both.where(_passes_sketch_filter(percent) & is_similar).select(
        pairs.columns
    )


def _leader_candidate_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set with the leaders of its probed cells.

    The leader is the member with the fewest unique cells (``oddity``), since it is most likely the original.
    """
    set_bands = sets.select("node", "oddity", inline("bands"))
    probes = set_bands.select(
        "node", "oddity", explode(F.slice("keys", 1, _PROBED_CELLS)).alias("key")
    )
    leaders = probes.groupBy("key").agg(
        F.min(struct("oddity", "node"))["node"].alias("dst")
    )
    return (
        skew_join(probes, leaders, "key", how="inner")
        .selectExpr("node AS src", "dst")
        .where("src != dst")
    )


def _cross_component_cells(sets: DataFrame) -> DataFrame:
    """Return the cells through which a set could still match a set in another ``component``.

    Uses prefix filtering: with cells ordered rarest first, two matching sets share one before either ``spare`` suffix.
    """
    set_bands = sets.select(
        "node", "size", "component", posexplode("bands").alias("visit", "band")
    )
    cells = set_bands.select(
        "node",
        "size",
        "component",
        "visit",
        "band.spare",
        explode("band.keys").alias("key"),
    )
    cell_stats = cells.groupBy("key").agg(
        expr("count(*) AS owners"), expr("min(component) < max(component) AS mixed")
    )
    shared_cells = skew_join(cells, cell_stats.where("mixed"), "key", how="inner")
    frequency_window = Window.partitionBy("node", "size", "visit").orderBy(
        desc("owners"), "key"
    )
    ranked = shared_cells.withColumn("commonness", row_number().over(frequency_window))
    return ranked.where("commonness > spare").select("key", "node", "component")


def _find_unresolved_cells(cells: DataFrame) -> tuple[DataFrame, int]:
    """Return the cells that span multiple components, and the maximum component count of any cell.

    Each row includes its cell's number of ``components`` and its ``largest`` component.
    """
    component_sizes = cells.groupBy("key", "component").count().groupBy("key")
    largest = F.max(struct("count", "component"))["component"]
    unresolved = component_sizes.agg(
        largest.alias("largest"), F.count("*").alias("components")
    ).where("components > 1")
    members = skew_join(
        cells.select("key", "node", "component"), unresolved, "key", how="inner"
    )
    return materialize_and_measure(members, "cells", expr("nvl(max(components), 0)"))


def _sample_candidate_pairs(cells: DataFrame, draw: int) -> DataFrame:
    """In each cell with many components, pair one set per component with one set of a sampled leader component."""

    def sample_by_hash(value: Column, id_col: str) -> Column:
        return min_by(value, xxhash64(id_col, lit(draw)))

    hot_cells = cells.where(col("components") > _FEW_COMPONENTS).groupBy(
        "key", "component"
    )
    representatives = hot_cells.agg(sample_by_hash(col("node"), "node").alias("node"))
    leaders = representatives.groupBy("key").agg(
        sample_by_hash(struct("node", "component"), "component").alias("leader")
    )
    with_leader = skew_join(representatives, leaders, "key", how="inner").where(
        "component != leader.component"
    )
    components_expr = "struct(component AS src, leader.component AS dst) AS components"
    return with_leader.selectExpr(
        "node AS src", "leader.node AS dst", components_expr
    ).distinct()


def _merge_by_sampled_leaders(
    clusters: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame | None]:
    """Merge components by comparing them against sampled leaders over several rounds.

    Return each set's ``fingerprint`` and ``component``, and the unresolved cells (``None`` if there are none).
    """
    cells, max_components = _find_unresolved_cells(
        materialize(_cross_component_cells(clusters), "contested")
    )
    clusters = clusters.select("fingerprint", "component")
    iteration = 0
    stalled_rounds = 0
    while max_components > _FEW_COMPONENTS and stalled_rounds < _DRAWS_IN_VAIN:
        pairs, pair_count = materialize_and_count(
            _sample_candidate_pairs(cells, iteration), "pairs"
        )
        edges = materialize(
            _verified(pairs, sets, percent).select("components.*").distinct(), "links"
        )
        comparisons_saved = (
            edges.groupBy("dst")
            .count()
            .selectExpr("nvl(sum(double(count) * count), 0) / 2")
            .first()[0]
        )
        iteration = iteration + 1
        stalled_rounds = 0 if comparisons_saved > pair_count else stalled_rounds + 1
        # An unproductive round doesn't justify rewriting the cells. The final step rediscovers its few edges.
        if not stalled_rounds:
            component_mapping = find_connected_components(edges)
            clusters = materialize(
                _relabel_components(clusters, component_mapping), "classes"
            )
            cells, max_components = _find_unresolved_cells(
                _relabel_components(cells, component_mapping)
            )
    return clusters, cells if max_components else None


def _find_candidate_sets(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets in unresolved cells, flagged ``remote`` if too many shingles are exclusive to their component.

    Exclusive shingles count towards the difference from any candidate in another component. A remote set uses more
    than its half of the allowed difference, so two remote sets cannot match. This happens, for example, with texts
    that add different words to the same long passage.
    """
    candidates = materialize(
        sets.drop("bands").join(cells.select("node", "component").distinct(), "node"),
        "involved",
    )
    shingles = candidates.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(expr("min(component) < max(component) AS mixed"))
        .where("mixed")
    )
    shared_counts = (
        skew_join(shingles, shared_shingles, "shingle", how="left_semi")
        .groupBy("node")
        .count()
    )
    remote_expr = f"{100 + percent} * (size - count) > {100 - percent} * size AS remote"
    return candidates.join(shared_counts, "node").selectExpr(
        "node", "size", "bits", remote_expr
    )


def _joined_in_tiles(ones: DataFrame, others: DataFrame, tile_size: int) -> DataFrame:
    """Join ``ones`` and ``others`` on ``group``, returning their ``member`` columns as ``one`` and ``other``.

    Both sides of a group are salted into buckets, and each pair of buckets is a tile small enough for one task.
    """
    sides = (
        ones.selectExpr("group", "1 AS is_one")
        .union(others.selectExpr("group", "0"))
        .groupBy("group")
    )
    bucket_counts = (
        salt_bucket_count(count_if(col("is_one") == side), tile_size) for side in (1, 0)
    )
    grid_sizes = (
        sides.agg(*bucket_counts)
        .toDF("group", "rows", "columns")
        .where("rows > 0 AND columns > 0")
    )
    ones, others = (
        skew_join(side, grid_sizes, "group", how="inner") for side in (ones, others)
    )
    join_keys = ["group", "row", "column"]
    salted_left = ones.select(
        "group",
        salt_bucket("rows", "member.node"),
        explode_salt_buckets("columns"),
        "member",
    )
    salted_right = others.select(
        "group",
        explode_salt_buckets("rows"),
        salt_bucket("columns", "member.node"),
        "member",
    )
    return salted_left.toDF(*join_keys, "one").join(
        salted_right.toDF(*join_keys, "other").hint("merge"), join_keys
    )


def _cross_component_pairs(
    cells: DataFrame, sets: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs from different components that share a cell and pass the sketch filter.

    Pairs are skipped if both sets are ``remote`` or both belong to the cell's largest component.
    """
    member_expr = "struct(node, component, size, bits, component = largest AS in_largest) AS member"
    members = cells.join(_find_candidate_sets(cells, sets, percent), "node").selectExpr(
        "key", "remote", member_expr
    )
    members = materialize(members, "members")

    select_exprs = ("struct(key, remote) AS group", "member")
    left = members.where("NOT member.in_largest").selectExpr(*select_exprs)
    compatible_flags = explode(expr("IF(remote, array(false), array(false, true))"))
    pairs = _joined_in_tiles(
        left,
        members.withColumn("remote", compatible_flags).selectExpr(*select_exprs),
        tile_size,
    )
    is_canonical_pair = expr(
        "one.component != other.component AND (other.in_largest OR one.node < other.node)"
    )
    return pairs.where(is_canonical_pair & _passes_sketch_filter(percent)).selectExpr(
        "one.node AS src",
        "other.node AS dst",
        "struct(one.component AS src, other.component AS dst) AS components",
    )


def _relabel_components(df: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the minimum connected component id from the ``least`` mapping."""
    joined = skew_join(df, least.toDF("component", "least"), "component")
    return joined.withColumn("component", coalesce("least", "component")).drop("least")


def cluster_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80, tile_size: int = 1000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    A document's shingles are the distinct ``width``-word n-grams of its full ``text``, with ASCII letters lowercased;
    a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least ``percent``
    percent. Shingles are compared by their 64-bit hashes. ``tile_size`` does not affect the result.

    Null, empty or blank texts have no shingles and never match. Rows with a null id never match either, and get a
    null component. Duplicate rows are all returned, and empty input produces empty output. If several texts share
    an id, a match on any of them counts for that id. Other columns are ignored, regardless of their names.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the percentage must lie between 1 and 100"
        )
    sketcher = Sketcher(width, percent)
    texts = documents.select(
        col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("bytes")
    )
    with short_lived_shuffles(documents.sparkSession):
        doc_sets = materialize(
            _compute_shingle_sets(_with_unique_cell_counts(texts, sketcher), sketcher),
            "measured",
        )
        sets = materialize(_deduplicate_sets(doc_sets, sketcher), "sets")
        initial_components = find_connected_components(
            _verified(_leader_candidate_pairs(sets), sets, percent)
        )
        clusters, cells = _merge_by_sampled_leaders(
            _relabel_components(
                sets.withColumn("component", col("node")), initial_components
            ),
            sets,
            percent,
        )
        if cells is not None:
            pairs = _cross_component_pairs(cells, sets, percent, tile_size)
            clusters = _relabel_components(
                clusters,
                find_connected_components(
                    _verified(pairs, sets, percent).select("components.*")
                ),
            )

    singletons = doc_sets.where("fingerprint IS NULL").select(
        "doc_id", "size", "doc_id"
    )
    clustered = skew_join(
        doc_sets,
        clusters.select("fingerprint", "component"),
        "fingerprint",
        how="inner",
    )
    return (
        clustered.select("doc_id", "size", "component")
        .union(singletons)
        .toDF("doc_id", "n_shingles", "component_id")
    )


def drop_near_duplicates(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each cluster from ``cluster_near_duplicates``, with all its columns.

    If several rows share that id, the one that sorts first as JSON is kept. Rows with a null id are always kept.
    """
    canonical_ids = (
        clusters.where("doc_id = component_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
    )
    nested = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = deduplicate_by_key(
        skew_join(nested, canonical_ids, "doc_id", how="inner"), ["doc_id"], "rows"
    )
    return unnest_row(deduplicated).union(documents.where("doc_id IS NULL"))
