"""Vocabulary divergence between sources of the same language.

A term's score depends only on two counts, and most terms share those counts with many others. Terms with equal counts
are therefore grouped into histogram bins. Each bin is scored once and weighted by its number of terms when ranking.
Only the few bins that reach the top N are expanded back into terms.

Texts are never shuffled: tasks pre-aggregate counts by group and term. All arithmetic uses exact integers.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from zonesift.llm.arrays import (
    array_from_bytes,
    flatten_bytes,
    item_lengths,
    rebatch_rows,
    run_starts,
)
from zonesift.llm.rows import short_lived_shuffles
from zonesift.llm.text import text_or_empty
from zonesift.operators.dedup import top_n_per_key
from zonesift.operators.joins import broadcast_if_small, skew_join
from zonesift.sources.scratch import materialize

# Fixed-point scale for shares (relative frequencies), and the pseudocount for additive smoothing.
SCALE = 1_000_000_000
PRIOR = 2

GROUP = ("lang", "source")

# Translation table that lowercases A to Z and maps ASCII non-letters to spaces.
_FOLDED = re.sub(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]", b" ", bytes(range(256))).lower()
_LOAD_BYTES, _LOAD_ROWS = 16 << 20, 1 << 18
_CELL = (*GROUP, "count", "lang_count")


def _count_batch_terms(load: pa.RecordBatch) -> pa.RecordBatch:
    """Count occurrences and documents per group and term. A text without terms is counted under the empty term."""
    langs, sources = (
        load[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP
    )
    group_keys = langs << 32 | sources
    order = group_keys.argsort()
    data, offsets = flatten_bytes(load["text"])
    texts = pc.ascii_split_whitespace(
        array_from_bytes(data.tobytes().translate(_FOLDED), offsets, pa.large_string())
    )
    terms = texts.values.dictionary_encode()

    # Sort by term, group and document, so each term's documents are contiguous within a group.
    keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | np.repeat(order.argsort(), item_lengths(texts))
    )
    doc_starts = run_starts(keys)
    term_ids = keys[doc_starts] >> 32
    doc_indices = order[keys[doc_starts] & 0xFFFFFFFF]
    starts = run_starts(
        term_ids << 32 | group_keys[order].searchsorted(group_keys)[doc_indices]
    )
    key_columns = {name: load[name].take(doc_indices[starts]) for name in GROUP}
    key_columns["term"] = terms.dictionary.cast(pa.string()).take(term_ids[starts])
    counts = {
        "count": np.diff(doc_starts[starts], append=len(keys)),
        "documents": np.diff(starts, append=len(doc_starts)),
    }
    return pa.record_batch(key_columns | counts)


def term_counts(documents: DataFrame) -> DataFrame:
    """Return term frequency (``count``) and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    Every input group has at least one row, possibly just for the empty term, whose counts are not meaningful.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_batch_terms, rebatch_rows(batches, _LOAD_BYTES, _LOAD_ROWS))

    texts = documents.select(
        *(text_or_empty(name).alias(name) for name in (*GROUP, "text"))
    )
    partials = texts.mapInArrow(
        count_partition,
        "lang string, source string, term string, count long, documents long",
    )
    return partials.groupBy(*GROUP, "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


def _smoothed_share_sql(count: str, mass: str) -> str:
    """Return SQL for the smoothed share of a count, where ``mass`` is the sum of all smoothed counts."""
    return (
        f"1 + CAST({count} + {PRIOR} AS decimal(20)) * {SCALE} DIV greatest({mass}, 1)"
    )


def _divergence_sql(one: str, other: str) -> str:
    """Return SQL for the triangular discrimination of two shares."""
    return f"(({one} - {other}) * ({one} - {other}) DIV ({one} + {other}))"


def _compute_group_masses(
    counts: DataFrame, vocabulary: DataFrame, bins: DataFrame
) -> DataFrame:
    """Compute each group's smoothed total count (``mass``) and the share of an unseen term (``absent``).

    Also returns the vocabulary size (``terms``) and smoothed total count (``lang_mass``) of the group's language.
    """
    langs = vocabulary.groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_count").alias("in_lang")
    )
    zero_counts = counts.select(*GROUP, lit(0).alias("in_group"))
    subtotals = zero_counts.union(bins.selectExpr(*GROUP, "count * multiplicity"))
    groups = skew_join(
        subtotals.groupBy(*GROUP).agg(F.sum("in_group").alias("in_group")),
        langs,
        "lang",
    ).fillna(0)
    mass_exprs = (
        f"in_group + {PRIOR} * terms AS mass",
        f"in_lang + {PRIOR} * terms AS lang_mass",
    )
    return groups.selectExpr(*GROUP, "terms", *mass_exprs).withColumn(
        "absent", expr(_smoothed_share_sql("0", "mass"))
    )


def _top_terms(
    kept: DataFrame, bins: DataFrame, groups: DataFrame, top: int
) -> DataFrame:
    """Return each group's ``top`` terms among those overrepresented relative to its language."""
    shares = {
        "p": expr(_smoothed_share_sql("count", "mass")),
        "q": expr(_smoothed_share_sql("lang_count", "lang_mass")),
    }
    overrepresented = (
        skew_join(bins, groups, *GROUP, how="inner").withColumns(shares).filter("p > q")
    )
    scored = overrepresented.selectExpr(
        *_CELL, "multiplicity", f"{_divergence_sql('p', 'q')} AS value"
    )

    # Bins with equal scores form a level. Each level has at least one term, so only the first `top` levels can qualify.
    levels = scored.groupBy(*GROUP, "value").agg(F.sum("multiplicity").alias("size"))
    offset = F.sum("size").over(
        Window.partitionBy(*GROUP).orderBy(desc("value"))
    ) - col("size")
    top_levels = top_n_per_key(levels, GROUP, [desc("value")], top, "level").select(
        *GROUP, "value", offset.alias("before")
    )
    qualifying = skew_join(
        scored, top_levels.filter(col("before") < top), *GROUP, "value", how="inner"
    )
    top_bins = materialize(qualifying.drop("multiplicity"), "chosen")

    candidates = skew_join(
        kept, broadcast_if_small(top_bins, top_bins), *_CELL, how="inner"
    )
    ranked = top_n_per_key(
        candidates, [*GROUP, "value"], ["term"], top, "place"
    ).filter(f"before + place <= {top}")
    return ranked.selectExpr(
        *GROUP, "'term' AS part", "term AS item", "value", "int(before + place) AS rank"
    )


def _score_source_pairs(
    kept: DataFrame, bins: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute the total divergence of each pair of sources in a language, without generating rows for missing terms.

    The baseline assumes that neither source contains any term. Each source's bins add a correction that assumes the
    other source contains none, and the bins of terms found in both sources add a final correction.
    """
    others = groups.selectExpr(
        "lang", "source AS other", "mass AS other_mass", "absent AS other_absent"
    )
    both_absent = _divergence_sql("absent", "other_absent")
    source_only = _divergence_sql("p", "other_absent")
    p = expr(_smoothed_share_sql("count", "mass"))
    q = expr(_smoothed_share_sql("other_count", "other_mass"))

    def key_by_pair(df: DataFrame, score_sql: str) -> DataFrame:
        return df.selectExpr(
            "lang", "least(source, other)", "greatest(source, other)", score_sql
        )

    baseline = key_by_pair(
        skew_join(groups, others, "lang", how="inner").filter("source < other"),
        f"terms * {both_absent}",
    )

    by_count = bins.groupBy(*GROUP, "count").agg(
        F.sum("multiplicity").alias("multiplicity")
    )
    source_bins = skew_join(by_count, groups, *GROUP, how="inner").withColumn("p", p)
    paired_bins = skew_join(source_bins, others, "lang", how="inner").filter(
        "source != other"
    )
    one_sided = key_by_pair(
        paired_bins, f"multiplicity * ({source_only} - {both_absent})"
    )

    other_counts = kept.selectExpr(
        "lang", "term", "source AS other", "count AS other_count"
    )
    shared_terms = skew_join(kept, other_counts, "lang", "term", how="inner").filter(
        "source < other"
    )
    joint_bins = shared_terms.groupBy(*GROUP, "other", "count", "other_count").agg(
        F.count("*").alias("multiplicity")
    )
    joint_bins = skew_join(
        skew_join(joint_bins, groups, *GROUP), others, "lang", "other"
    ).withColumns({"p": p, "q": q})
    correction = f"{_divergence_sql('p', 'q')} - {source_only} - {_divergence_sql('absent', 'q')} + {both_absent}"
    two_sided = key_by_pair(joint_bins, f"multiplicity * ({correction})")

    contributions = (
        baseline.union(one_sided)
        .union(two_sided)
        .toDF("lang", "one", "other", "amount")
    )
    totals = contributions.groupBy("lang", "one", "other").agg(
        F.sum("amount").alias("value")
    )
    symmetric_pairs = totals.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(desc("value"), "item"))
    return symmetric_pairs.select(
        *GROUP, lit("pair").alias("part"), "item", "value", rank.alias("rank")
    )


def audit_divergence(
    documents: DataFrame, min_documents: int = 10, top: int = 10
) -> DataFrame:
    """Compare each (``lang``, ``source``) group with the other sources of its language and list its distinctive terms.

    A term is a run of ASCII letters and non-ASCII characters anywhere in ``text``, with A to Z lowercased. A language's
    vocabulary is the V terms that appear in at least ``min_documents`` of its documents. In a group or language with N
    occurrences of vocabulary terms, a term with count c has the share p = 1 + floor(10^9 (c + 2) / (N + 2 V)). The
    score of two shares is floor((p - q)^2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is ``pair``, the items are
    all other sources of the language, and the value is the score summed over the vocabulary. Where it is ``term``, the
    items are the ``top`` vocabulary terms that occur in the group with a greater share than in the language. Ranks
    start at 1 in descending order of value, with ties broken by the items' UTF-8 bytes.

    A null text, language or source is treated as an empty string, and groups without terms are still compared. Every
    row counts as a document, including duplicates. Empty input returns no rows. All other columns are ignored,
    regardless of name.
    """
    if top < 1:
        raise ValueError("ask for at least one term")
    with short_lived_shuffles(documents.sparkSession):
        counts = materialize(term_counts(documents), "counts")
        by_lang = counts.filter("term != ''").groupBy("lang", "term")
        totals = by_lang.agg(
            F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")
        )
        vocabulary = materialize(
            totals.filter(col("documents") >= min_documents).drop("documents"),
            "vocabulary",
        )
        vocab_counts = materialize(
            skew_join(
                counts.drop("documents"), vocabulary, "lang", "term", how="inner"
            ),
            "kept",
        )
        bins = materialize(
            vocab_counts.groupBy(*_CELL).agg(F.count("*").alias("multiplicity")),
            "cells",
        )
        masses = materialize(_compute_group_masses(counts, vocabulary, bins), "masses")
        groups = broadcast_if_small(masses, masses)
        return _score_source_pairs(vocab_counts, bins, groups).union(
            _top_terms(vocab_counts, bins, groups, top)
        )
