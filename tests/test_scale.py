"""Test query plan properties that matter on a cluster: shuffles, pruning, broadcasts and data skew."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64

from tests.support import (
    AS_OF,
    NO_AUTO_BROADCAST,
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    get_shuffled_columns,
)
from zonesift.operators import enrichment, graphs, joins, network, questions
from zonesift.operators.ordered import ChunkedTimelines
from zonesift.queries import dns, domains, feed, hosting, pages, threats
from zonesift.sources import archives, arrow
from zonesift.sources.tables import Tables

# Simulate cluster behavior on small data by lowering the AQE partition size thresholds to a few kilobytes.
SMALL_SCALE_CONF = NO_AUTO_BROADCAST | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}
ROWS = 90_000


@pytest.fixture
def tables(spark, odd_folder):
    return Tables(spark, odd_folder)


@pytest.fixture
def skewed(spark):
    """Return two months of data in which one hot key accounts for a third of the rows."""
    timestamp_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id)) AS at"
    )
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", timestamp_expr
    )


def largest_task_share(df) -> float:
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(xxhash64(*df.columns))
    )
    return max(row.rows for row in sizes_df.collect()) / ROWS


def test_enrichment_runs_in_jvm_and_shuffles_wide_rows_once(spark, tables):
    with settings(spark, NO_AUTO_BROADCAST):
        enriched_df = enrichment.enrich_domains(
            tables.dns_profiles, tables.lookups, AS_OF.date()
        )
        assert not re.search(
            "NestedLoop|Cartesian|Python|Arrow|SinglePartition",
            get_physical_plan(enriched_df),
        )
        assert (
            sum(
                "mail_dmarc" in columns for columns in get_shuffled_columns(enriched_df)
            )
            == 1
        )


def test_tables_above_size_threshold_are_not_broadcast(
    spark, tables, odd_folder, monkeypatch
):
    expected = sorted(domains.serving_view(spark, odd_folder).collect())
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_AUTO_BROADCAST):
        view_df = domains.serving_view(spark, odd_folder)
        assert sorted(view_df.collect()) == expected
    assert "Broadcast" not in get_physical_plan(view_df)


def test_table_of_unknown_size_is_not_broadcastable(spark, tables):
    assert joins.is_broadcastable(tables.tld_lookup)
    assert not joins.is_broadcastable(make_df(spark, "domain", ["a.test"]))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = [
            line
            for line in get_physical_plan(dns.dns_ns(spark, odd_folder)).splitlines()
            if "FileScan" in line
        ]
    feed_scan, log_scan = scans
    assert "ReadSchema: struct<domain:string>" in feed_scan
    assert "EqualTo(status,ok)" in log_scan and "EqualTo(qtype,NS)" in log_scan


def test_page_bodies_are_parsed_once_and_never_shuffled(spark, odd_folder):
    changes_df = pages.page_changes(spark, odd_folder)
    assert get_physical_plan(changes_df).count("regexp_extract_all(body") == 1
    shuffles = get_shuffled_columns(changes_df)
    assert shuffles and not any("body" in columns for columns in shuffles)


def test_old_scans_are_dropped_before_shuffle(tables):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(tables.current_profiles),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    lookup_df = (
        spark.range(2 * ROWS)
        .groupBy(expr("id DIV 2 AS key"))
        .agg(count("*").alias("entries"))
    )
    with settings(spark, SMALL_SCALE_CONF):
        assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_task_share(joins.skew_join(skewed, lookup_df, "key")) < 0.1
        totals_df = (
            joins.skew_join(skewed, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("entries"), F.max("at"))
        )
        totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_domains_are_repartitioned_before_building_dns_questions(spark):
    hosts_df = spark.range(3_200).selectExpr(
        "id AS lookup_id", "id || '.test' AS qname"
    )
    log_df = hosts_df.selectExpr(
        "*",
        "'MX' AS qtype",
        "0 AS pos",
        "'0 .' AS rdata",
        "'ok' AS status",
        "0 AS asked_at",
    )
    domains_df = hosts_df.selectExpr("qname AS domain").distinct()
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        for questions_df, per_domain in (
            questions.build_initial_questions(domains_df),
            8,
        ), (questions.build_follow_up_questions(domains_df, log_df), 2):
            partition_sizes = [
                size
                for _, size in questions_df.groupBy(spark_partition_id())
                .count()
                .collect()
            ]
            assert sum(partition_sizes) == 3_200 * per_domain
            assert max(partition_sizes) < sum(partition_sizes) / 16


def test_chunked_timelines_distribute_hot_key_across_partitions(spark, skewed):
    timelines = ChunkedTimelines(["key"], ["at"])
    with settings(spark, SMALL_SCALE_CONF):
        assert largest_task_share(timelines.with_previous(skewed, "id")) < 0.15
        assert (
            largest_task_share(timelines.with_running(skewed, {"total": (F.sum, "id")}))
            < 0.15
        )


@pytest.mark.parametrize(
    "query", [feed.rescan_queue, threats.owner_clusters, hosting.resolve_alias_chains]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, odd_folder, query):
    result_df = query(spark, odd_folder)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)


def test_executor_code_unpickles_without_package_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['zonesift'] = None; pickle.load(sys.stdin.buffer)"
    executor_code = [
        network.fetch_urls,
        graphs.connected_components,
        archives.read_zipped_lines,
        arrow.ArrowShardSink,
    ]
    pickled = cloudpickle.dumps(executor_code)
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
