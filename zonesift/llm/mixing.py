"""Mix data sources to target weights using balanced sampling.

A document's expected copy count is its source's target divided by the source's size. The integer part is assigned
directly, and the cube method (Deville and Tillé, 2004) rounds the fractional part to 0 or 1 with a random walk
that preserves the source's word and document counts. This flight phase runs in parallel on blocks of bounded size,
then repeats on the undecided documents until only a few per source remain for the landing phase.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from zonesift.llm.rows import (
    salt_bucket_count,
    deduplicate_by_key,
    repeat_rows,
    unnest_row,
)
from zonesift.llm.text import text_or_empty, split_words
from zonesift.operators.joins import skew_join
from zonesift.operators.ordered import number_rows
from zonesift.sources.scratch import materialize, materialize_and_measure

_MAX_LANDING_UNITS = 8
_ROUNDING_TOLERANCE = 1e-9
# Unlike a sum of doubles, a sum of decimals does not depend on the order in which tasks finish.
_WEIGHT_DECIMAL_TYPE = "decimal(38, 20)"


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but a few inclusion probabilities to 0 or 1, preserving their sum, size-weighted sum and expectations.

    Undecided units are processed in triples. Each triple has one direction that preserves both sums: the cross product
    of (1, 1, 1) and its sizes. The triple moves forward or backward along it until one probability reaches 0 or 1.
    """
    probs = probs.copy()
    while (
        excess := len(undecided := np.flatnonzero((probs > 0) & (probs < 1)))
        - _MAX_LANDING_UNITS
    ) > 0:
        triples = rng.permutation(undecided)[
            : 3 * min(excess, len(undecided) // 3)
        ].reshape(-1, 3)
        direction = np.cross([1.0, 1.0, 1.0], sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        is_increasing = direction > 0
        with np.errstate(divide="ignore"):
            forward = (
                np.where(is_increasing, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(is_increasing, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, keeping the count within one of their sum and minimizing total size error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    outcomes = np.array([*product((0.0, 1.0), repeat=len(undecided))])
    errors = outcomes - probs[undecided]
    sort_keys = (
        np.abs(errors).sum(axis=1),
        np.abs(errors @ sizes[undecided]),
        np.abs(errors.sum(axis=1)) >= 1,
    )
    rounded = probs.copy()
    rounded[undecided] = outcomes[np.lexsort(sort_keys)[0]]
    return rounded


def _round_block_probabilities(block: pa.Table) -> pa.Table:
    block = block.sort_by([("draw", "ascending"), ("size", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    probs = run_flight_phase(
        block["chance"].to_numpy(),
        sizes,
        np.random.default_rng(abs(block["draw"][0].as_py())),
    )
    is_final_pass = block["lanes"][0].as_py() == 1
    rounded = pa.array(run_landing_phase(probs, sizes) if is_final_pass else probs)
    return block.set_column(block.column_names.index("chance"), "chance", rounded)


def _round_probabilities(units: DataFrame, block_size: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1. Each pass leaves few enough undecided units to merge buckets (``lanes``)."""
    is_undecided = expr("chance > 0 AND chance < 1")
    decided_dfs = []
    while True:
        blocks = units.withColumn("lane", pmod("draw", "lanes"))
        rounded = blocks.groupBy("origin", "lane").applyInArrow(
            _round_block_probabilities, blocks.schema.toNullable()
        )
        rounded, num_undecided = materialize_and_measure(
            rounded, "flight", count_if(is_undecided)
        )
        decided_dfs.append(rounded.filter(~is_undecided))
        if not num_undecided:
            return reduce(DataFrame.union, decided_dfs)
        units = rounded.filter(is_undecided).withColumn(
            "lanes", salt_bucket_count("lanes", block_size // _MAX_LANDING_UNITS)
        )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    numbered, _ = number_rows(sources, [source.asc_nulls_last()], "turn")
    return numbered.withColumn(
        "weight", lit([*map(float, weights)])[(col("turn") - 1) % len(weights)]
    ).drop("turn")


def _with_targets(sources: DataFrame, budget: float, max_copies: float) -> DataFrame:
    """Replace ``weight`` with ``target`` in the per-source DataFrame, which may be as large as one row per site.

    Uses water-filling: each target is the minimum of the source's cap and its weight times a shared level. Each pass
    caps the sources that reach their cap and redistributes the remaining budget, until the level stops increasing.
    """
    sources, total_words = materialize_and_measure(
        sources, "sources", F.sum("source_size")
    )
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        sums = F.sum(when(is_capped, col("source_size"))), F.sum(
            when(~is_capped, weight).cast(_WEIGHT_DECIMAL_TYPE)
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_level = (
            (budget * total_words - max_copies * (capped_words or 0))
            / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level)).drop(
                "weight"
            )
        level = next_level


def _document_key() -> Column:
    """Build the join key that identifies a document. Unlike plain columns, structs also match on null fields."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("unit")


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_copies: float = 1.0,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Compute each document's copy count in the mix from its ``doc_id``, ``source`` and the words of its ``text``.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a list assigned round-robin
    to the sorted sources, nulls last. ``budget`` times the total word count is allocated by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed to the other sources. A source's
    sampled word count differs from its target by less than the length of its longest document.

    Returns one row per document: ``unit``, ``rows`` (its input row count), ``size``, ``source_size``, ``target`` and
    ``copies`` (the total across its rows). Rows are duplicates if id, source and text are equal, including nulls. A
    null source is treated as a regular source, a null or empty text has size 0, sources with no words are not sampled,
    and empty input returns no rows. The result depends on the rows, ``seed`` and ``block_size``, not on partitioning.
    Other columns are ignored, regardless of their names.
    """
    if block_size < 2 * _MAX_LANDING_UNITS:
        raise ValueError(
            f"a block must hold at least {2 * _MAX_LANDING_UNITS} documents"
        )
    doc_sizes = documents.select(
        _document_key(),
        size(split_words(text_or_empty("text"))).cast("long").alias("size"),
    )
    doc_counts = doc_sizes.groupBy("unit", "size").agg(count("*").alias("rows"))
    units = materialize(doc_counts.withColumn("origin", struct("unit.source")), "units")
    sources = units.groupBy("origin").agg(
        expr("sum(rows * size) AS source_size"),
        salt_bucket_count(count("*"), block_size).alias("lanes"),
    )
    targets = _with_targets(_with_weights(sources, weights), budget, max_copies)

    quota = col("rows") * coalesce(try_divide("target", "source_size"), lit(0.0))
    sample_cols = {
        "copies": floor(quota),
        "chance": quota - floor(quota),
        "draw": xxhash64("unit", lit(seed)),
    }
    rounded = _round_probabilities(
        skew_join(units, targets, "origin").withColumns(sample_cols), block_size
    )
    return rounded.selectExpr(
        "unit",
        "rows",
        "size",
        "source_size",
        "target",
        "copies + bigint(chance) AS copies",
    )


def expand_plan_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row, with ``doc_id`` and ``source``. Duplicates split copies evenly."""
    return repeat_rows(plan, "rows", "repeat").selectExpr(
        "unit.doc_id",
        "unit.source",
        "size",
        "source_size",
        "target",
        "(copies + repeat) DIV rows AS copies",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document according to its planned copy count, preserving all columns.

    If duplicates differ in columns other than id, source and text, the row that sorts first as JSON is used for all.
    """
    keyed = documents.select(struct("*").alias("row"), _document_key())
    sampled = skew_join(
        keyed,
        plan.filter("copies > 0").select("unit", "rows", "copies"),
        "unit",
        how="inner",
    )
    return unnest_row(
        repeat_rows(deduplicate_by_key(sampled, ["unit"], "rows"), "copies", "copy")
    )
