from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    split_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    fail_first_attempt,
    collect_rows,
    settings,
    read_table_rows,
)
from zonesift.llm.mixing import (
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    expand_plan_to_rows,
    plan_mix,
)
from zonesift.llm.queries import source_mix


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    active_weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while active_weights:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(active_weights.values())
        capped_sources = [
            source
            for source, weight in active_weights.items()
            if words_per_weight * weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight
                for source, weight in active_weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del active_weights[source]
    return targets


def assert_balanced(plan_rows: list[tuple]) -> None:
    """Assert that (source, size, target, copies) rows meet each source's word target with a proportional document count."""
    rows_by_source = defaultdict(list)
    for source, *values in plan_rows:
        rows_by_source[source].append(values)
    targets = reference_targets(
        {source: sum(row[0] for row in rows) for source, rows in rows_by_source.items()}
    )
    for source, rows in rows_by_source.items():
        sizes, planned_targets, copies = np.array(rows).T
        sampling_rate = targets[source] / max(sizes.sum(), 1)
        assert planned_targets == pytest.approx(targets[source])
        assert abs(sizes @ copies - targets[source]) <= sizes.max()
        assert abs(copies.sum() - sampling_rate * len(rows)) < 1 + 1e-6
        assert (np.abs(copies - sampling_rate) < 1).all()


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    inclusion_probs = rng.random(40)
    sizes = rng.integers(0, 500, 40).astype(float)
    trials = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)]
    )
    assert trials.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert trials @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 8
    assert trials.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_equal_sizes_yield_exact_sample_count():
    sizes = np.full(100, 7.0)
    selection_mask = run_landing_phase(
        run_flight_phase(np.full(100, 0.25), sizes, np.random.default_rng(2)), sizes
    )
    assert Counter(selection_mask) == {0: 75, 1: 25}


def test_multilevel_sampling_balances_skewed_source_and_is_deterministic(spark):
    rows = [
        (doc_id, "w " * (doc_id * 37 % 200), "hot" if doc_id % 2 else f"s{doc_id % 10}")
        for doc_id in range(1200)
    ]
    documents_df = make_documents_df(spark, rows)
    plan_df = expand_plan_to_rows(
        plan_mix(documents_df, (3, 1, 2), 1.5, 2, block_size=48)
    )
    assert_balanced(collect_rows(plan_df, "source", "size", "target", "copies"))
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        rerun_plan = plan_mix(
            fail_first_attempt(documents_df.repartition(3)),
            (3, 1, 2),
            1.5,
            2,
            block_size=48,
        )
    assert_same_rows(expand_plan_to_rows(rerun_plan), plan_df)


def test_many_uneven_sources_meet_targets_across_partitions(spark):
    rows = [
        (
            doc_id,
            "w " * (1 + doc_id * doc_id % 900),
            f"site{doc_id}" if doc_id else None,
        )
        for doc_id in range(500)
    ]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_partition_conf):
        plan_df = expand_plan_to_rows(
            plan_mix(make_documents_df(spark, rows), (3, 1, 2), 1.5, 2)
        )
    assert_balanced(collect_rows(plan_df, "source", "size", "target", "copies"))


def test_plans_and_samples_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(1, "a flood of one row", "b")] * 25_000,
        (2, None, "wordless"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "row rows unit size copies"
    )
    plan = plan_mix(documents_df, (3, 1, 2), 1.5, 2)
    plan_rows = collect_rows(
        expand_plan_to_rows(plan), "doc_id", "source", "size", "target", "copies"
    )
    expected_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert_same_rows([row[:3] for row in plan_rows], expected_sizes)
    assert_balanced([row[1:] for row in plan_rows])

    mix_df = apply_mix(documents_df, plan)
    assert mix_df.columns == documents_df.columns
    assert_same_rows(
        mix_df.select("doc_id", "source"),
        [row[:2] for row in plan_rows for _ in range(row[-1])],
    )


def test_named_weights_exclude_unlisted_sources(spark):
    documents_df = make_documents_df(
        spark,
        [(doc_id, "two words", ["a", None, "c"][doc_id % 3]) for doc_id in range(90)],
    )
    mix_df = apply_mix(
        documents_df, plan_mix(documents_df, {"a": 5, None: 1}, max_copies=3)
    )
    assert collect_rows(mix_df.groupBy("source").count()) == [(None, 15), ("a", 75)]


def test_empty_input_yields_empty_mix(spark):
    documents_df = make_documents_df(spark, [])
    plan = plan_mix(documents_df, [1])
    assert (
        expand_plan_to_rows(plan).collect()
        == apply_mix(documents_df, plan).collect()
        == []
    )


def test_sample_data_mix_is_balanced(spark):
    data_dir = sample_data_dir("sf0.01")
    source_by_doc_id = {
        row["doc_id"]: row["source"] for row in read_table_rows(data_dir, "documents")
    }
    mix_rows = source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in mix_rows) == sorted(source_by_doc_id)
    assert_balanced(
        [
            (source_by_doc_id[row.doc_id], row.size, row.target, row.taken / row.size)
            for row in mix_rows
        ]
    )
