from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TEXT_CORRUPTORS,
    make_documents_df,
    split_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from zonesift.sources.scratch import materialize

CLEAN_DOCS = [
    (seed, generate_prose(seed), f"source{seed % 4}") for seed in range(100, 340)
]
JUNK_DOCS = [
    (seed, TEXT_CORRUPTORS[seed % 3](split_words(generate_prose(seed))), "source0")
    for seed in range(400, 445)
]
# These numeric texts have no word frequent enough to trigger the rules; only the classifier rejects them.
GARBLED_DOCS = [
    (seed, " ".join(str(seed**5 * n % 999_983) for n in range(100)), "source1")
    for seed in range(500, 512)
]
DUPLICATE_DOCS = [
    (600, CLEAN_DOCS[0][1], "source2"),
    (601, f"{CLEAN_DOCS[1][1]} and more", "source2"),
]


def write_tables(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    with_conflicting_columns(
        make_documents_df(spark, rows), "row kept score ids copies"
    ).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    labels = [(row[0], 1) for row in CLEAN_DOCS[::2]] + [
        (row[0], 0) for row in JUNK_DOCS[::2] + GARBLED_DOCS[::2]
    ]
    rows = CLEAN_DOCS + JUNK_DOCS + GARBLED_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCUMENTS
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def count_ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_pipeline_produces_expected_output_at_each_stage(spark, folder, tokenizer):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), name)
        results.append(docs.collect())
    rule_filtered, classifier_filtered, deduplicated, mixed, encoded = results

    prose_docs = [row for row in EDGE_CASE_DOCUMENTS if len(split_words(row[1])) >= 50]
    assert count_ids(rule_filtered) == count_ids(
        CLEAN_DOCS + GARBLED_DOCS + DUPLICATE_DOCS + prose_docs
    )
    assert count_ids(classifier_filtered) == count_ids(
        CLEAN_DOCS + DUPLICATE_DOCS + prose_docs
    )
    assert count_ids(deduplicated) == Counter(set(count_ids(CLEAN_DOCS + prose_docs)))
    assert {count_ids(mixed)[row.doc_id] for row in deduplicated} <= {0, 1, 2}
    assert len(mixed) > len(deduplicated)
    assert {row.kept for row in mixed} == {"theirs"}
    expected = Counter((row.doc_id, *tokenizer.encode(row.text).ids) for row in mixed)
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded)


CONFLICTING_COLUMNS = "row rows size bytes kept score decoded component_id unit copies"


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, folder, tokenizer, name
):
    docs = with_conflicting_columns(
        make_documents_df(spark, CLEAN_DOCS + EDGE_CASE_DOCUMENTS), CONFLICTING_COLUMNS
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = result_df.collect()
    assert {
        row[column]
        for row in rows
        for column in [*CONFLICTING_COLUMNS.split(), "odd name.x"]
    } == {"theirs"}
    if name == "bpe_encoding":
        expected = Counter(
            (doc_id, *tokenizer.encode(text or "").ids)
            for doc_id, text, _ in CLEAN_DOCS + EDGE_CASE_DOCUMENTS
        )
        assert Counter((row.doc_id, *row.ids) for row in rows) == expected
        assert all(row.round_trip for row in rows)
        return

    assert result_df.columns == docs.columns
    output_counts = Counter(row[:3] for row in rows)
    input_counts = Counter(CLEAN_DOCS + EDGE_CASE_DOCUMENTS)
    prose_counts = Counter(
        row for row in input_counts.elements() if len(split_words(row[1])) >= 50
    )
    if name == "quality_rules":
        assert output_counts == prose_counts
    elif name == "quality_classifier":
        assert prose_counts <= output_counts <= input_counts
        assert len({output_counts[row] for row in input_counts if not row[1]}) == 1
    elif name == "near_duplicates":
        assert output_counts <= input_counts and count_ids(
            (input_counts - output_counts).elements()
        ) == {9005: 1, 9006: 1}
    else:
        assert (
            output_counts <= input_counts + input_counts
            and output_counts.total() > input_counts.total()
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
