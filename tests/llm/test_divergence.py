import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sample_data_dir,
    connect_duckdb,
    fail_first_attempt,
    get_physical_plan,
)
from zonesift.llm import divergence
from zonesift.llm.divergence import audit_divergence
from zonesift.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from zonesift.operators import joins

COLUMNS = "lang string, source string, text string"


def score(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def reference_shares(counts: Counter, vocab: list[str]) -> dict[str, int]:
    smoothed_total = sum(counts[term] + 2 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 2) // smoothed_total for term in vocab}


def reference_audit(
    rows: list[tuple], min_documents: int = 10, top: int = 10
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, counts_by_source in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q = reference_shares(sum(counts_by_source.values(), Counter()), vocab)
        shares = {
            source: reference_shares(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares.items():
            pairs = {
                other: sum(score(p[t], shares[other][t]) for t in vocab)
                for other in shares
                if other != source
            }
            terms = {
                t: score(p[t], q[t])
                for t in vocab
                if counts_by_source[source][t] and p[t] > q[t]
            }
            for part, scores, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                results += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return results


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_audit_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(divergence, "_LOAD_BYTES", 5000)
    rng = random.Random(broadcast_bytes)
    rows = [
        (
            rng.choice("xxy"),
            rng.choice("aaabcde"),
            generate_prose(seed, rng.randint(1, 80)),
        )
        for seed in range(400)
    ]
    audit_df = audit_divergence(fail_first_attempt(table(spark, COLUMNS, rows)))
    assert_same_rows(audit_df, reference_audit(rows))
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(audit_df))


def test_breaks_ties_by_utf8_byte_order(spark):
    # In UTF-16 the emoji would sort before the full-width letter.
    tied = ["z", "é", "ａ", "😀"]
    rows = [
        ("x", "a", " ".join(["best"] * 3 + tied[::-1] * 2)),
        *(("x", source, "other " * 30) for source in tied),
    ]
    audit_df = audit_divergence(table(spark, COLUMNS, rows), min_documents=1, top=4)
    assert_same_rows(audit_df, reference_audit(rows, 1, 4))
    items = [
        row.item
        for row in audit_df.filter("source = 'a'").orderBy("part", "rank").collect()
    ]
    assert items == [*tied, "best", *tied[:3]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (lang, source, text)
        for _, text, source in EDGE_CASE_DOCUMENTS
        for lang in ("x", None)
    ]
    rows += [
        ("", "", "École ÉCOLE éCOLE_x1y"),
        ("x", "mute", "1 2 3"),
        ("x", "void", None),
        ("alone", "a", "a a"),
    ] * 2
    rows += [("no terms", "a", "rare"), ("no terms", "b", "")]
    audit_df = audit_divergence(
        with_conflicting_columns(
            table(spark, COLUMNS, rows), "term count value rank item"
        ),
        min_documents=2,
    )
    expected = reference_audit(rows, 2)
    assert_same_rows(audit_df, expected)
    assert ("no terms", "a", "pair", "b", 0, 1) in expected


def test_empty_input_returns_no_rows(spark):
    assert audit_divergence(table(spark, COLUMNS, [])).collect() == []


def test_shares_are_exact_for_counts_beyond_double_precision(spark):
    count = 3 * 10**17 - 3
    smoothed_total = 9 * 10**17 + 900
    (share,) = (
        spark.range(1)
        .selectExpr(divergence._smoothed_share_sql(f"{count}L", f"{smoothed_total}L"))
        .first()
    )
    assert share == 1 + 10**9 * (count + 2) // smoothed_total


def test_matches_reference_sql_on_sample_documents(spark):
    sf_dir = sample_data_dir("sf0.01")
    assert_matches_sql(
        source_divergence(spark, sf_dir), connect_duckdb(sf_dir), SOURCE_DIVERGENCE_SQL
    )
