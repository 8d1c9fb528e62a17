import random
import re
import textwrap
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, inline

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    generate_prose,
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
from zonesift.llm.license_texts import FULL_TEXTS, NOTICES, PHRASES
from zonesift.llm.licenses import (
    BLOCK_END,
    SENTENCE_END,
    scan_licenses,
    summarize_licenses,
    split_text_blocks,
)
from zonesift.llm.queries import license_findings


def tokenize_words(text: str) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())


def reference_matches(
    text: str | None, templates=NOTICES, threshold_pct: int = 80
) -> list[tuple]:
    blocks = [
        set(pairwise(tokenize_words(block)))
        for block in re.split(BLOCK_END, text or "")
    ]
    matches = []
    for template_id, (label, template_text) in enumerate(templates):
        sentences = [
            *filter(
                None,
                (
                    set(pairwise(tokenize_words(sentence)))
                    for sentence in re.split(SENTENCE_END, template_text)
                ),
            )
        ]
        hits = [
            (
                block_id,
                sentence_id,
                len(block_bigrams & sentence_bigrams),
                len(sentence_bigrams),
            )
            for block_id, block_bigrams in enumerate(blocks)
            for sentence_id, sentence_bigrams in enumerate(sentences)
            if 100 * len(block_bigrams & sentence_bigrams)
            >= threshold_pct * len(sentence_bigrams)
        ]
        covered = sum(
            dict(
                sorted((sentence_id, overlap) for _, sentence_id, overlap, _ in hits)
            ).values()
        )
        if 100 * covered >= threshold_pct * (total := sum(map(len, sentences))):
            matches += [
                (
                    block_id,
                    template_id,
                    sentence_id,
                    label,
                    overlap / size,
                    covered / total,
                )
                for block_id, sentence_id, overlap, size in hits
            ]
    return sorted(matches)


def reference_scan(text: str | None) -> tuple:
    words = tokenize_words(text or "")
    phrase_matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_matches = [
        (label, coverage) for *_, label, _, coverage in reference_matches(text)
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    labels = (
        ",".join(sorted(label_set))
        for label_set in (
            phrase_labels,
            phrase_labels | {label for label, _ in template_matches},
        )
    )
    score = max((coverage for _, coverage in template_matches), default=0.0)
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_labels_license_notices(spark):
    wrapped_notice = (
        "// Redistribution and use in source and binary forms, with or without\n"
        "// changes, are permitted provided that the following conditions\n// are met:"
    )
    cases = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        f"{generate_prose(1)}.\nRELEASED UNDER THE MIT LICENSE.\n{generate_prose(2)}": "mit",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "cc-by,cc-by-nc,reserved",
        "See the GNU Lesser General Public License.": "gpl,lgpl",
        wrapped_notice: "bsd",
        "The license of the MIT is under review, and rights are reserved for all.": "",
    }
    findings_df = summarize_licenses(
        scan_licenses(make_documents_df(spark, make_document_rows(cases)))
    )
    assert collect_rows(findings_df, "doc_id", "labels") == [*enumerate(cases.values())]


def test_detects_full_licenses_regardless_of_line_wrapping(spark):
    def wrap_text(text: str, width: int, prefix: str) -> str:
        paragraphs = (
            textwrap.fill(paragraph, width, break_long_words=False)
            for paragraph in text.split("\n\n")
        )
        return textwrap.indent("\n\n".join(paragraphs), prefix, lambda _line: True)

    wrap_styles = [(1, ""), (40, ""), (72, " * "), (80, "# "), (10_000, "")]
    cases = [
        (f"{generate_prose(1)}\n{wrap_text(text, *style)}", label)
        for label, text in FULL_TEXTS.items()
        for style in wrap_styles
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, make_document_rows(text for text, _ in cases)),
        [*FULL_TEXTS.items()],
    )
    expected = [(doc_id, label, 1.0) for doc_id, (_, label) in enumerate(cases)]
    assert (
        collect_rows(summarize_licenses(scanned_df), "doc_id", "labels", "score")
        == expected
    )


def test_license_match_requires_most_sentences_and_counts_each_once(spark):
    paragraphs = FULL_TEXTS["zlib"].split("\n\n")
    texts = [
        "\n\n".join(selection)
        for selection in (paragraphs * 2, paragraphs[:-1], paragraphs[:2] * 5)
    ]
    findings = collect_rows(
        summarize_licenses(
            scan_licenses(make_documents_df(spark, make_document_rows(texts)))
        )
    )
    assert findings == [
        (doc_id, *reference_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-2:] for row in findings] == [
        ("zlib", 1.0),
        ("zlib", pytest.approx(0.9, abs=0.05)),
        ("", 0.0),
    ]


def test_match_block_indexes_resolve_to_source_text(spark):
    text = "Some words.\nReleased under the MIT License.\nMore words\n\nAll rights reserved.\nALL RIGHTS RESERVED"
    documents_df = make_documents_df(spark, make_document_rows([text]))
    scanned_df = scan_licenses(fail_first_attempt(documents_df))
    matches_df = scanned_df.join(documents_df, "doc_id").select(
        "text", inline("matches")
    )
    assert collect_rows(
        matches_df.select("block", "label", split_text_blocks()[col("block")])
    ) == [
        (1, "mit", "Released under the MIT License"),
        (3, "reserved", "All rights reserved"),
        (4, "reserved", "ALL RIGHTS RESERVED"),
    ]
    assert scanned_df.first().places == [(9, "reserved"), (12, "reserved")]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefilters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    sentences = [
        " ".join(rng.choices("abcde", k=rng.randint(4, 14))) for _ in range(12)
    ]
    template_texts = [
        *sentences,
        *(". ".join(rng.sample(sentences, 3)) for _ in range(6)),
    ]
    templates = [
        (f"t{i}", template_text) for i, template_text in enumerate(template_texts)
    ]
    texts = [
        " ".join(rng.choices([*"aabbccdde", ".\n"], k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    findings_df = scan_licenses(
        make_documents_df(spark, make_document_rows(texts)), templates, percent=percent
    )
    expected = [reference_matches(text, templates, percent) for text in texts]
    assert collect_rows(findings_df, "doc_id", "matches") == [*enumerate(expected)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        "cc by cc-BY",
        "x cc",
        "all rights.\n\nreserved",
        "écc by",
        "cc by",
        f"{generate_prose(1, 30_000)} cc_by",
    ]
    rows = [
        *make_document_rows(texts),
        *EDGE_CASE_DOCUMENTS,
        (None, "under the MIT license", None),
        (0, "CC0 1.0 Universal", None),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "row block places matches labels score"
        )
    )
    assert_same_rows(
        summarize_licenses(scanned_df),
        [(doc_id, *reference_scan(text)) for doc_id, text, _ in rows],
    )
    assert (
        summarize_licenses(scan_licenses(make_documents_df(spark, []))).collect() == []
    )


def test_sample_data_findings_match_reference_without_python_udfs(spark):
    data_dir = sample_data_dir("sf0.01")
    findings_df = license_findings(spark, data_dir)
    assert_same_rows(
        findings_df,
        [
            (row["doc_id"], *reference_scan(row["text"]))
            for row in read_table_rows(data_dir, "documents")
        ],
    )
    assert not re.search("Python|Arrow|ExistingRDD", get_physical_plan(findings_df))
