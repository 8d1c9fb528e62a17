"""Evaluate the models against held-out labels."""

import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.plain_pages import read_pages
from tests.support import (
    assert_same_rows,
    sample_data_dir,
    make_df,
    fetch_sql_rows,
    read_table_rows,
)
from zonesift.learning import classifier, language, risk
from zonesift.learning.features import is_held_out
from zonesift.learning.segments import hosting_segments
from zonesift.operators.pages import latest_pages
from zonesift.queries import estimates, pages, terms
from zonesift.schemas import LOOKUP_SCHEMAS, PROFILE_SCHEMA
from zonesift.sources.tables import Tables


@pytest.fixture(scope="module")
def sample(spark):
    """Return sample tables that are large enough for model training."""
    return Tables(spark, sample_data_dir("sf0.1"))


def area_under_roc(scores: list[tuple[bool | None, float]]) -> float:
    negatives = sorted(score for label, score in scores if label is False)
    ranks = [
        (bisect_left(negatives, score) + bisect_right(negatives, score)) / 2
        for label, score in scores
        if label
    ]
    return sum(ranks) / len(ranks) / len(negatives)


def test_roc_auc_counts_ties_as_half(spark):
    scores = [
        (True, 0.9),
        (True, 0.5),
        (False, 0.5),
        (False, 0.7),
        (False, 0.1),
        (None, 1.0),
    ]
    metrics_df = classifier.compute_roc_auc(
        spark.createDataFrame(scores, "label boolean, score double")
    )
    assert tuple(metrics_df.first()) == (2, 3, area_under_roc(scores))


def assert_model_quality(
    spark, scores_df, output_dir: str, labels: list[tuple], min_auc: float
) -> None:
    rows = scores_df.collect()
    assert_same_rows([(row.domain, row.label) for row in rows], labels)
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(row.domain.encode()) % 5 == 0)
        for row in rows
    )
    auc = area_under_roc([(row.label, row.score) for row in rows if row.held_out])
    assert auc >= min_auc
    assert spark.read.parquet(
        f"{output_dir}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)


def test_parking_model_trains_on_dns_profiles(spark, sample, tmp_path):
    ok_pages_sql = f"({pages.PAGE_PARKED_SQL} AND http_status = 200)"
    labels_sql = f"""
    SELECT DISTINCT domain, parked <> 'Not Parked' FROM dns_profiles
    LEFT JOIN {terms.first_row_per_key(ok_pages_sql, "domain", "fetched_at DESC, fetch_id DESC")} USING (domain)"""
    scores_df = risk.learn_parking(
        sample.dns_profiles, sample.http_responses, str(tmp_path)
    )
    assert_model_quality(
        spark, scores_df, str(tmp_path), fetch_sql_rows(sample.folder, labels_sql), 0.8
    )

    model_df = spark.read.parquet(str(tmp_path / "model"))
    subset_filter = "domain < 'c'"
    rescored_df = risk.score_parking(
        sample.dns_profiles.filter(subset_filter), model_df, str(tmp_path / "later")
    )
    assert_same_rows(
        rescored_df, scores_df.filter(subset_filter).select("domain", "score")
    )


def test_threat_model_trains_on_feed_without_label_leakage(spark, sample, tmp_path):
    threats_df = sample.listed("phishing", "malware")
    output_dir = str(tmp_path / "all")
    scores_df = risk.learn_threats(
        sample.domain_feed, threats_df, sample.suffixes, output_dir
    )
    labels = fetch_sql_rows(
        sample.folder, f"SELECT domain, domain IN {terms.THREATS} FROM {terms.NAMES}"
    )
    assert_model_quality(spark, scores_df, output_dir, labels, 0.85)

    feed_df = sample.domain_feed.repartition(3)
    train_threats_df = threats_df.filter(~is_held_out("domain"))
    refit_df = risk.learn_threats(
        feed_df, train_threats_df, sample.suffixes, str(tmp_path / "blind")
    )
    assert sorted(refit_df.select("domain", "score").collect()) == sorted(
        scores_df.select("domain", "score").collect()
    )

    rescored_df = risk.score_threats(
        feed_df, spark.read.parquet(f"{output_dir}/model"), str(tmp_path / "later")
    )
    assert_same_rows(rescored_df, scores_df.select("domain", "score"))


def test_language_model_trains_on_stored_translations(spark, sample, tmp_path):
    rows = language.learn_page_language(
        sample.http_responses, sample.translations, str(tmp_path)
    ).collect()
    texts = {page["fetch_id"]: page["text"] for page in read_pages(sample.folder)}
    assert sorted(row.fetch_id for row in rows) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(texts[row.fetch_id].encode()) % 5 == 0)
        for row in rows
    )

    labels = defaultdict(set)
    for translation in read_table_rows(sample.folder, "translations"):
        labels[translation["text"]] |= {translation["language"]} - {None}
    predictions = {(texts[row.fetch_id], row.language) for row in rows if row.held_out}
    is_correct = [
        prediction in labels[text] for text, prediction in predictions if labels[text]
    ]
    assert len(is_correct) >= 100 and sum(is_correct) / len(is_correct) >= 0.9
    assert spark.read.parquet(str(tmp_path / "quality")).first().accuracy >= 0.9


def test_hosting_segments_group_service_variants_and_report_rule_coverage(spark):
    lander = {"ns": "ns1.lander.test", "a": "198.51.100.1", "ip_int": 2}
    configs = {
        "named": (10, {"ns": "ns1.parking.test", "a": "192.0.2.1", "ip_int": 1}),
        "unnamed": (6, lander),
        "one step away": (3, lander | {"mx_domain": "mail.test"}),
        "two steps away": (
            1,
            lander | {"mx_domain": "mail.test", "ptr": "a.other.test"},
        ),
        "blank": (2, {}),
    }
    profiles = [
        config | {"domain": f"{name}.{n}"}
        for name, (count, config) in configs.items()
        for n in range(count)
    ]
    segments_df = hosting_segments(
        make_df(spark, PROFILE_SCHEMA, profiles),
        make_df(spark, LOOKUP_SCHEMAS["asn_ip4"], []),
    )
    other_segments = {
        "named": ('{"ns":"parking.test","network":"192.0.2"}', 10, 10, 1, 1),
        "blank": ("{}", 2, None, 1, 0),
    }
    lander_segment = ('{"ns":"lander.test","network":"198.51.100"}', 10, 10, 0.6, 0)
    assert_same_rows(
        segments_df,
        [
            (
                row["domain"],
                *other_segments.get(row["domain"].split(".")[0], lander_segment),
            )
            for row in profiles
        ],
    )


def test_high_density_segments_are_mostly_parked(spark, sample):
    labels_df = latest_pages(
        sample.http_responses.filter("http_status = 200"), "parked"
    )
    labeled_segments_df = estimates.learn_hosting_segments(spark, sample.folder).join(
        labels_df, "domain"
    )
    is_dense = expr("(domains_per_address >= 100) IS TRUE")
    parked_rate = dict(
        labeled_segments_df.groupBy(is_dense)
        .agg(expr("avg(int(parked != 'Not Parked'))"))
        .collect()
    )
    assert parked_rate[True] > 0.75
    assert parked_rate[False] < 0.25
