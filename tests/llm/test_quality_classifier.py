import math
import zlib
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    TEXT_CORRUPTORS,
    make_documents_df,
    make_document_rows,
    split_words,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    collect_rows,
    read_table_rows,
)
from zonesift.llm.byte_network import CHUNK_BYTES, chunk_texts, train
from zonesift.llm.quality_classifier import (
    fit_classifier,
    score_quality,
    sample_training_data,
)
from zonesift.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    (
        generate_prose(seed)
        if seed % 4
        else TEXT_CORRUPTORS[seed % 3](split_words(generate_prose(seed)))
    )
    for seed in range(160)
]
TRUE_LABELS = np.array([int(seed % 4 > 0) for seed in range(160)])


@pytest.fixture(scope="module")
def network():
    return train(
        [text.encode() for text in TEXTS[:80]], TRUE_LABELS[:80], steps=60, seed=0
    )


def test_classifies_held_out_texts(network):
    assert (
        (network.probabilities([text.encode() for text in TEXTS[80:]]) >= 0.5)
        == TRUE_LABELS[80:]
    ).all()


@pytest.mark.parametrize("length", [6, CHUNK_BYTES, CHUNK_BYTES + 1, 5000])
def test_every_byte_ngram_is_contained_in_a_chunk(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, chunk_counts = chunk_texts([b"before", text, b""])
    chunk_ngrams = {
        tuple(chunk[start : start + 6])
        for chunk in chunks[1:-1].tolist()
        for start in range(CHUNK_BYTES)
    }
    assert chunk_ngrams >= {
        tuple(text[start : start + 6]) for start in range(length - 5)
    }
    assert chunk_counts.tolist() == [1, len(chunks) - 2, 1]


def reference_probability(network, text: bytes) -> float:
    """Compute the forward pass with explicit loops over filters, chunks, positions and bytes."""
    embedding, filters, filter_biases, (mean_weights, max_weights), logit = (
        values.tolist() for values in network
    )
    padded = [*text, *[256] * (CHUNK_BYTES - len(text))]
    last_start = len(padded) - CHUNK_BYTES
    chunks = [
        padded[start : start + CHUNK_BYTES]
        for start in [*range(0, last_start, CHUNK_BYTES - 8), last_start]
    ]

    def apply_kernel(kernel: list[list[float]], window: list[int]) -> float:
        return sum(
            math.sumprod(weights, embedding[byte])
            for weights, byte in zip(kernel, window, strict=True)
        )

    for kernel, filter_bias, mean_weight, max_weight in zip(
        filters, filter_biases, mean_weights, max_weights, strict=True
    ):
        positions = range(CHUNK_BYTES - len(kernel) + 1)
        chunk_maxima = [
            max(
                apply_kernel(kernel, chunk[pos : pos + len(kernel)])
                for pos in positions
            )
            for chunk in chunks
        ]
        features = [math.tanh(chunk_max + filter_bias) for chunk_max in chunk_maxima]
        logit += mean_weight * mean(features) + max_weight * max(features)
    return 1 / (1 + math.exp(-logit))


def test_forward_pass_matches_reference(network):
    texts = [
        (TEXTS[1] + TEXTS[0]).encode()[:length]
        for length in (0, 1, 255, 256, 257, 504, 505, 1200)
    ]
    assert network.probabilities(texts) == pytest.approx(
        [reference_probability(network, text) for text in texts]
    )


def test_corrupted_suffix_lowers_score_of_long_text(network):
    clean_text = generate_prose(1, 20_000)
    clean_score, corrupted_score = network.probabilities(
        [clean_text.encode(), (clean_text + TEXTS[0] * 30).encode()]
    )
    assert corrupted_score < clean_score


def test_gradient_matches_finite_differences():
    texts = [text.encode() for text in TEXTS[:6]]
    labels = TRUE_LABELS[:6]
    network = train(texts, labels, steps=2, seed=1)
    rng = np.random.default_rng(1)

    def compute_loss(**overrides) -> float:
        return -np.log(
            np.abs(1 - labels - network._replace(**overrides).probabilities(texts))
        ).mean()

    for name, values, gradient in zip(
        network._fields, network, network.gradient(texts, labels), strict=True
    ):
        step = 1e-4 * np.sign(gradient) * rng.random(values.shape)
        loss_delta = compute_loss(**{name: values + step}) - compute_loss(
            **{name: values - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=0.02)


def test_edge_case_scores_match_single_row_inference(spark, network):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "score bytes"
    )
    expected = [
        (doc_id, network.probabilities([(text or "").encode()])[0])
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert all(0 <= score <= 1 for _, score in expected)
    assert_same_rows(
        score_quality(documents_df, network).select("doc_id", "score"), expected
    )
    assert score_quality(documents_df.limit(0), network).collect() == []


def test_training_sample_has_full_texts_with_unambiguous_labels_within_limits(spark):
    rows = [
        *make_document_rows(["good", "junk", "both", "none", None]),
        (0, "twin", "a"),
        (None, "no id", "a"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "label quality"
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (4, 0), (None, 1), (9, 1)],
    )
    assert collect_rows(sample_training_data(documents_df, labels_df)) == [
        (b"", 0),
        (b"good", 1),
        (b"junk", 0),
    ]
    assert (
        sample_training_data(
            documents_df, labels_df.filter("doc_id < 2"), max_rows=1
        ).count()
        == 1
    )
    assert (
        sum(
            len(text)
            for text, _ in sample_training_data(
                documents_df, labels_df, max_bytes=7
            ).collect()
        )
        == 4
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    documents_df = make_documents_df(spark, make_document_rows(TEXTS[:3]))
    scored_df = score_quality(
        documents_df,
        fit_classifier(
            sample_training_data(documents_df, table(spark, LABELS_SCHEMA, labels))
        ),
    )
    assert_same_rows(scored_df.select("score"), [(score,)] * 3)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    scored_rows = collect_rows(
        quality_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in scored_rows
    )
    predictions = {doc_id: label for doc_id, held_out, label in scored_rows if held_out}
    held_out_labels = [
        row
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) > 0.9
