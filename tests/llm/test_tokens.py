import hashlib
import os
import random
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    fail_first_attempt,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from zonesift.llm import bpe
from zonesift.llm.pre_tokens import pre_tokenizer
from zonesift.llm.queries import token_counts, token_round_trips
from zonesift.llm.token_counts import count_tokens, count_pre_token_pieces
from zonesift.llm.vocabulary import Vocabulary

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 'stdmS.-09²é漢😀́\0",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
]
EDGE_CASE_TEXTS = [
    "it's  they'll 'd ''s we'",
    "a<|endoftext|> b <|endoftext|><|endoftext|>'s  <|endoftext|",
    "aaaaaaa ------- ........ 0000000   \n\n\n x",
    *(generate_prose(seed, 500) for seed in range(5)),
]
ROWS = make_document_rows(EDGE_CASE_TEXTS) + EDGE_CASE_DOCUMENTS


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
    )
)
def test_pre_tokenization_and_bpe_merges_match_reference_tokenizer(
    vocabulary, tokenizer, texts
):
    pre_tokenized = pre_tokenizer(vocabulary.special_ids).split(pa.array(texts))
    actual_ids = [
        bpe.pieces_of(pre_tokens.values, vocabulary).flatten().to_pylist()
        for pre_tokens in pre_tokenized
    ]
    assert actual_ids == [reference_token_ids(tokenizer, text) for text in texts]


def test_special_tokens_do_not_match_across_text_boundaries():
    pre_tokenized = pre_tokenizer(["aba"]).split(
        pa.array(["xab", "aba a", "", "b", "a", "abaaba"])
    )
    assert pre_tokenized.to_pylist() == [
        ["xab"],
        ["aba", " a"],
        [],
        ["b"],
        ["a"],
        ["aba", "aba"],
    ]


def test_unicode_character_classes_match_reference_tokenizer(tokenizer):
    code_points = [
        *range(0x3100),
        *random.Random(1).sample(
            [*range(0x3100, 0xD800), *range(0xE000, 0x34000)], 20_000
        ),
    ]
    text = "".join(f"a{character}1{character}." for character in map(chr, code_points))
    expected = [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert pre_tokenizer([]).split(pa.array([text]))[0].as_py() == expected


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr("zonesift.llm.pre_tokens._SPLIT_BYTES", 1000)
    monkeypatch.setattr(bpe, "_LOAD", 1000)
    monkeypatch.setattr(bpe, "_HANDED_ON_AT_ONCE", 100)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, ROWS), "ids decoded"
    )
    round_trip_df = bpe.decode(
        bpe.encode(documents_df, vocabulary), vocabulary, text="decoded"
    )
    expected = [
        (doc_id, reference_token_ids(tokenizer, text), text or "")
        for doc_id, text, _ in ROWS
    ]
    assert_same_rows(round_trip_df.select("doc_id", "ids", "decoded"), expected)
    assert round_trip_df.columns == documents_df.columns
    assert_same_rows(bpe.round_trip(documents_df, vocabulary), round_trip_df)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(id_limit), k=12)
        for id_limit in (256, 50_300)
        for _ in range(200)
    ]
    rows = [*enumerate(sequences), (400, None), (401, []), (402, [None, -1, 64])]
    decoded_df = bpe.decode(table(spark, "id int, ids array<int>", rows), vocabulary)
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "",
        "a",
    ]
    assert collect_rows(decoded_df, "id", "text") == [*enumerate(expected)]


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, tokenizer):
    encoded_df = bpe.encode(spark.sql("SELECT string(x'61ff62') AS text"), vocabulary)
    assert encoded_df.first().ids == reference_token_ids(tokenizer, "a�b")


@pytest.mark.parametrize("common_limit", [0, 100, 1 << 18])
def test_token_counts_are_independent_of_join_split(
    spark, vocabulary, tokenizer, common_limit
):
    documents_df = with_conflicting_columns(
        fail_first_attempt(make_documents_df(spark, ROWS)), "row sums n_tokens"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text, _ in ROWS
    ]
    assert_same_rows(count_tokens(documents_df, vocabulary, common_limit), expected)


def test_each_pre_token_is_listed_once(spark, vocabulary):
    piece_counts_df = count_pre_token_pieces(
        make_documents_df(
            spark, make_document_rows(["so so so", "so zzzq"])
        ).repartition(2),
        vocabulary,
    )
    assert collect_rows(piece_counts_df) == [
        (" so", 2, 1),
        (" zzzq", 1, 3),
        ("so", 2, 1),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_texts(spark, vocabulary, texts):
    documents_df = make_documents_df(spark, make_document_rows(texts))
    assert collect_rows(count_tokens(documents_df, vocabulary), "n_tokens") == [
        (0,)
    ] * len(texts)
    assert collect_rows(
        bpe.decode(bpe.encode(documents_df, vocabulary), vocabulary), "ids", "text"
    ) == [([], "")] * len(texts)


def test_tokenizer_unpickles_without_package_installed(vocabulary, tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['zonesift'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        [vocabulary, pre_tokenizer(vocabulary.special_ids), bpe.pieces_of]
    )
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=payload,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_sample_data_counts_and_round_trips_match_reference_tokenizer(spark, tokenizer):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = sample_data_dir("sf0.01")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    reference_rows = [
        (doc_id, text, reference_token_ids(tokenizer, text))
        for doc_id, text in texts.items()
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in reference_rows
    ]
    assert collect_rows(token_counts(spark, data_dir)) == expected_counts
    round_trip_df = token_round_trips(spark, data_dir)
    expected_digests = [
        (
            doc_id,
            len(ids),
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(text),
        )
        for doc_id, text, ids in reference_rows
    ]
    assert collect_rows(round_trip_df) == expected_digests
    assert get_physical_plan(round_trip_df).count("there_and_back(") == 1
