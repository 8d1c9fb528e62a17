import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_connected_components,
    make_document_rows,
    split_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_data_dir,
    connect_duckdb,
    fail_first_attempt,
    collect_rows,
)
from zonesift.llm import jaccard_join
from zonesift.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from zonesift.llm.parity_sketches import Sketcher, bit_sketch
from zonesift.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_clusters(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [
        (doc_id, reference_shingles(text, width)) for doc_id, text, _ in rows
    ]
    pairs = combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    )
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    component_ids = reference_connected_components(
        (doc_id for doc_id, _ in shingle_sets), edges
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate groups of texts of varied lengths by editing earlier members, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for group_id, length in enumerate([3, 6, 8, 9, 12, 20, 35, 60, 90, 140, 300]):
        variants = [split_words(generate_prose(group_id, length))]
        for i in range(25):
            words = [*rng.choice(variants)]
            position = rng.randrange(length)
            words[position : position + rng.randint(0, 1 + length // 12)] = [
                f"new{i}"
            ] * rng.randint(0, 2)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 3000), st.floats(0, 1), st.integers(30, 100), st.integers(0, 1 << 32)
)
def test_sets_at_threshold_stay_within_cell_mismatch_limit(
    overlap, split_ratio, threshold_pct, seed
):
    sketcher = Sketcher(5, threshold_pct)
    diff_size = overlap * 100 // threshold_pct - overlap
    hashes = np.random.default_rng(seed).integers(
        -(1 << 63), 1 << 63, overlap + diff_size
    )
    split_index = round(split_ratio * diff_size)
    left = np.sort(hashes[: split_index + overlap])
    right = np.sort(hashes[split_index:])
    assert (
        np.bitwise_count((bit_sketch(left) ^ bit_sketch(right)).view(np.uint64)).sum()
        <= diff_size
    )

    smaller, larger = sorted((left, right), key=len)
    index_band = sketcher.bands(len(smaller))[0]
    (probe_band,) = (
        band for band in sketcher.bands(len(larger)) if band.number == index_band.number
    )
    mismatched_cells = (
        sketcher.keys(smaller, index_band) != sketcher.keys(larger, probe_band)
    ).sum()
    assert (
        mismatched_cells
        <= diff_size
        <= min(index_band.may_differ, probe_band.may_differ)
    )
    assert probe_band.may_differ < probe_band.cells


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
def test_clusters_match_brute_force(spark, width, percent):
    rows = make_document_rows(generate_near_duplicates(percent))
    clusters_df = cluster_near_duplicates(
        fail_first_attempt(make_documents_df(spark, rows)), width, percent, tile_size=3
    )
    assert_same_rows(clusters_df, reference_clusters(rows, width, percent))


def test_clusters_match_brute_force_without_leader_probing(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PROBED_CELLS", 0)
    rows = make_document_rows(generate_near_duplicates(1))
    assert_same_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), tile_size=5),
        reference_clusters(rows),
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs in each verification step."""
    pair_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return pair_counts


@pytest.mark.parametrize("copies", [200, 2000])
def test_avoids_all_pairs_comparison_when_initial_leaders_are_just_below_threshold(
    spark, compared, copies
):
    base_words = [f"w{i}" for i in range(400)]
    suffix = [f"v{i}" for i in range(48)]
    originals = [base_words] * copies + [base_words[:-48] + suffix] * copies
    texts = [" ".join([*words, f"own{i}"]) for i, words in enumerate(originals)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, make_document_rows(texts))
    )
    assert collect_rows(clusters_df, "doc_id", "component_id") == [
        (n, n // copies * copies) for n in range(2 * copies)
    ]
    assert len(compared) > 1 and sum(compared) < 3 * len(texts)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, compared):
    words = split_words(generate_prose(0, 150))
    passage = generate_prose(1, 60)
    variants = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1500)
    ]
    partial_overlaps = [
        f"{passage} {generate_prose(seed, 60)}" for seed in range(2, 502)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark,
            make_document_rows([*variants, *variants[:1] * 1000, *partial_overlaps]),
        )
    )
    assert collect_rows(clusters_df, "doc_id", "component_id") == [
        (n, 0 if n < 2500 else n) for n in range(3000)
    ]
    assert sum(compared) < 5 * 3000


def test_shared_passage_with_unique_suffixes_yields_no_tiled_join_rows(
    spark, monkeypatch
):
    join_counts = []
    original_join = jaccard_join._joined_in_tiles

    def join_spy(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(jaccard_join, "_joined_in_tiles", join_spy)
    texts = [
        " ".join([generate_prose(0, 130), *(f"own{doc_id}-{i}" for i in range(20))])
        for doc_id in range(500)
    ]
    assert collect_rows(
        cluster_near_duplicates(make_documents_df(spark, make_document_rows(texts)))
    ) == [(n, 146, n) for n in range(500)]
    assert join_counts == [0]


def test_handles_edge_case_rows_threshold_ties_and_conflicting_columns(spark):
    nine_words = "a b c d e f g h i"
    texts = [
        nine_words,
        nine_words[:-2].upper(),
        nine_words[:-4],
        "two words",
        "TWO\twords",
        "é",
        "É",
        None,
        "",
    ]
    texts += [generate_prose(1), generate_prose(4) + " x"]
    rows = [
        *make_document_rows(texts),
        *EDGE_CASE_DOCUMENTS,
        (9010, generate_prose(5, 50_000), None),
        (9011, generate_prose(3) + " x", None),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row rows size bytes component_id"
    )
    clusters_df = cluster_near_duplicates(documents_df)
    expected = reference_clusters(rows)
    assert_same_rows(clusters_df, expected)
    assert expected[:3] == [(0, 5, 0), (1, 4, 0), (2, 3, 2)]

    deduplicated_df = drop_near_duplicates(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [*{(component_id,) for _, _, component_id in expected}, (None,)],
    )


def test_empty_input_yields_no_clusters(spark):
    documents_df = make_documents_df(spark, [])
    clusters_df = cluster_near_duplicates(documents_df)
    assert (
        clusters_df.collect()
        == drop_near_duplicates(documents_df, clusters_df).collect()
        == []
    )


def test_sample_data_clusters_match_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_matches_sql(
        near_duplicate_classes(spark, data_dir),
        connect_duckdb(data_dir),
        NEAR_DUPLICATE_CLASSES_SQL,
    )
