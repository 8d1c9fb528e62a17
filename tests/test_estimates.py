"""Test approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import count_if

from tests.support import list_data_files, sample_data_dir, fetch_sql_rows
from zonesift.operators.screen import apply_bloom_filter
from zonesift.plans.digests import store_threat_screen
from zonesift.queries import estimates, terms


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else sample_data_dir(request.param)


def assert_counts_close(estimated_df, expected: list[tuple], tolerance: float) -> None:
    """Assert that each row's key and exact count match, and that the remaining estimates are within tolerance."""
    rows = sorted(map(tuple, estimated_df.collect()))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    for row, expected_row in zip(rows, expected, strict=True):
        assert row[2:] == pytest.approx(expected_row[2:], rel=tolerance, abs=2)


def test_approx_domains_per_isp_within_tolerance(spark, folder):
    sql = f"""
    WITH served AS (
        SELECT qname, {terms.address_number("rdata")} AS ip_int FROM dns_answers
        WHERE qtype = 'A' AND status = 'ok' AND ip_int IS NOT NULL)
    SELECT coalesce(isp, 'Unknown'), count(*), count(DISTINCT qname), count(DISTINCT ip_int)
    FROM served LEFT JOIN {terms.match_ip_ranges("SELECT ip_int FROM served")} USING (ip_int) GROUP BY 1"""
    assert_counts_close(
        estimates.approx_domains_per_isp(spark, folder),
        fetch_sql_rows(folder, sql),
        0.05,
    )


def test_approx_rolling_names_within_tolerance(spark, folder):
    sql = """
    WITH answered AS (SELECT asked_at::DATE AS day, qname FROM dns_answers WHERE status = 'ok')
    SELECT today, count(*) FILTER (day = today), count(DISTINCT qname) FILTER (day = today),
        count(DISTINCT qname) FILTER (day > today - 7), count(DISTINCT qname)
    FROM (SELECT DISTINCT day AS today FROM answered) JOIN answered ON day <= today GROUP BY 1"""
    assert_counts_close(
        estimates.approx_rolling_names(spark, folder), fetch_sql_rows(folder, sql), 0.05
    )


def test_approx_frequent_records_within_tolerance(spark, folder):
    sql = f"""
    SELECT qtype, {terms.host("rdata")}, sum(count(*)) OVER (PARTITION BY qtype), count(*)
    FROM dns_answers WHERE status = 'ok' AND rdata IS NOT NULL GROUP BY 1, 2"""
    exact = {
        (qtype, value): (total, count)
        for qtype, value, total, count in fetch_sql_rows(folder, sql)
    }
    estimated = {
        (row.qtype, row.value): row
        for row in estimates.approx_frequent_records(spark, folder).collect()
    }
    assert estimated.keys() >= {
        key for key, (total, count) in exact.items() if count >= 0.01 * total
    }
    for key, row in estimated.items():
        total, count = exact[key]
        assert row.type_rows == total and count >= 0.008 * total
        assert row.approx_rows == pytest.approx(count, abs=0.002 * total)


def test_approx_domain_age_quantiles_within_tolerance(spark, folder):
    sql = f"""
    SELECT {terms.last_label("name")}, list(age ORDER BY age) FROM (
        SELECT {terms.normal("domain")} AS name, {terms.AS_OF_DATE} - min(create_date)::DATE AS age FROM create_dates
        WHERE name <> '' AND create_date IS NOT NULL GROUP BY 1)
    GROUP BY 1"""
    rows = sorted(estimates.approx_domain_age_quantiles(spark, folder).collect())
    for row, (tld, ages) in zip(rows, fetch_sql_rows(folder, sql), strict=True):
        assert (row.tld, row.domains) == (tld, len(ages))
        for quantile, age in zip((0.1, 0.5, 0.9, 0.99), row[2:], strict=True):
            assert age in ages
            assert (
                bisect_left(ages, age) / len(ages) - 0.01
                <= quantile
                <= bisect_right(ages, age) / len(ages) + 0.01
            )


@pytest.mark.parametrize("members", [0, 3, 700, 50_000])
def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, suffixes, tmp_path, members
):
    domains_df = spark.range(members + 100_000).selectExpr(
        "id || '.test' AS domain", f"id < {members} AS is_member"
    )
    bloom_filter = store_threat_screen(
        domains_df.filter("is_member"), suffixes, str(tmp_path)
    )
    assert (
        sum(file.stat().st_size for file in list_data_files(tmp_path))
        <= 4 * members + 4096
    )
    match_counts_df = (
        apply_bloom_filter(domains_df, bloom_filter)
        .groupBy("is_member")
        .agg(count_if("suspect"))
    )
    match_counts = dict(match_counts_df.collect())
    assert match_counts.get(True, 0) == members
    assert match_counts[False] <= (700 if members else 0)
