"""Tests for the semi-join with Bloom filter prefiltering."""

import pytest

from tests.support import (
    NO_AUTO_BROADCAST,
    assert_same_rows,
    make_df,
    measuring,
    settings,
)
from zonesift.operators import joins, screen
from zonesift.operators.profiles import filter_log_for_feed
from zonesift.sources.scratch import materialize


@pytest.mark.parametrize(
    "words", [1, screen.MAX_TRAVELLING_WORDS], ids=["overfull", "roomy"]
)
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screen, "MAX_TRAVELLING_WORDS", words)
    df = spark.range(5000).selectExpr(
        "id", "nullif(id % 1000, 0) AS number", "string(id % 3) AS text"
    )
    keys_df = spark.range(0, 3000, 7).selectExpr(
        "string(id % 2) AS text", "int(nullif(id % 1400, 0)) AS number"
    )
    expected_df = df.join(keys_df, ["number", "text"], "left_semi").select(df.columns)
    assert_same_rows(screen.bloom_semi_join(df, keys_df), expected_df)
    assert screen.bloom_semi_join(df, keys_df.limit(0)).isEmpty()


def test_shuffle_size_for_fixed_feed_is_stable_when_log_grows_tenfold(
    spark, monkeypatch
):
    def filter_log_and_measure_shuffle(num_domains: int) -> tuple[list, int]:
        octets_expr = "array(10, id DIV 65536, id DIV 256 % 256, id % 256)"
        addresses_df = spark.range(num_domains).selectExpr(
            "id", f"CAST({octets_expr} AS array<string>) AS parts"
        )
        records_expr = """stack(2, id || '.test', 'A', array_join(parts, '.'),
            array_join(reverse(parts), '.') || '.in-addr.arpa', 'PTR', md5(string(id))) AS (qname, qtype, rdata)"""
        log_df = materialize(
            addresses_df.selectExpr("id AS lookup_id", records_expr, "'ok' AS status"),
            "log",
        )
        with measuring(spark) as metrics:
            rows = filter_log_for_feed(
                log_df, make_df(spark, "domain", [f"{i}.test" for i in range(500)])
            ).collect()
        return rows, metrics["bytes_shuffled"]

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_AUTO_BROADCAST):
        (small_log_rows, small_shuffle), (large_log_rows, large_shuffle) = (
            filter_log_and_measure_shuffle(20_000),
            filter_log_and_measure_shuffle(200_000),
        )
    assert len(small_log_rows) == 1000
    assert_same_rows(large_log_rows, small_log_rows)
    assert 0 < large_shuffle < 1.05 * small_shuffle
