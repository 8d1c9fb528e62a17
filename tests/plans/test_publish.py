import json

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    at_minute,
    collect_rows,
)
from zonesift.plans import publish
from zonesift.schemas import DOMAIN_TABLE_SCHEMA
from zonesift.sources.jdbc import JdbcTable

ACCEPTED_ROW = {
    "is_phishing": False,
    "is_malware": False,
    "decision_flag": True,
    "refresh_date": at_minute(0),
    "mbp": "Mail",
}


def make_shards_df(spark, **overrides: dict):
    return make_df(
        spark,
        DOMAIN_TABLE_SCHEMA,
        [
            ACCEPTED_ROW | fields | {"domain": domain}
            for domain, fields in overrides.items()
        ],
    )


@pytest.fixture
def stored(spark, tmp_path):
    return publish.stored_domain_table(spark, str(tmp_path))


@pytest.fixture(params=["folder", "database"])
def table(request, spark, stored, tmp_path):
    """Return a file-based or JDBC target table. The JDBC table uses in-memory Derby embedded in the Spark JVM."""
    jdbc_table = JdbcTable(
        spark,
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "domains_all",
        connections=1,
    )
    return stored if request.param == "folder" else jdbc_table


def test_publish_creates_or_replaces_table_and_resolves_columns_by_name(spark, table):
    publish.publish_domains(make_shards_df(spark, old={}), table)
    new_df = make_shards_df(spark, a={"isp": ""}, b={"decision_flag": False})
    stats_df = publish.publish_domains(
        new_df.selectExpr("1 AS extra", *reversed(new_df.columns)), table
    )
    assert_same_rows(table.read(), new_df)
    column_stats = {row.column_name: tuple(row)[1:] for row in stats_df.collect()}
    assert list(column_stats) == DOMAIN_TABLE_SCHEMA.names
    assert (column_stats["isp"], column_stats["decision_flag"]) == (
        (2, 1, None),
        (2, 2, 1),
    )


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("decision_flag"), "decision_flag"),
        (lambda df: df.withColumn("is_parked", df.mbp), "is_parked"),
        (lambda df: df.union(df), "2 rows for 1 domains"),
    ],
)
def test_invalid_shards_leave_table_unchanged(spark, stored, spoil, complaint):
    publish.publish_domains(make_shards_df(spark, old={}), stored)
    with pytest.raises(publish.PublishError, match=complaint):
        publish.publish_domains(spoil(make_shards_df(spark, new={})), stored)
    assert collect_rows(stored.read(), "domain") == [("old",)]


def test_row_count_mismatch_fails_publish_and_preserves_existing_table(
    spark, table, monkeypatch
):
    publish.publish_domains(make_shards_df(spark, old={}), table)
    original_staged = type(table).staged
    monkeypatch.setattr(
        type(table), "staged", lambda self, df: original_staged(self, df.limit(1))
    )
    with pytest.raises(
        publish.PublishError, match="hold 2 rows but the new table holds 1"
    ):
        publish.publish_domains(make_shards_df(spark, a={}, b={}), table)
    assert collect_rows(table.read(), "domain") == [("old",)]


def test_domain_lookup_requires_exact_match(spark, table):
    publish.publish_domains(make_shards_df(spark, a={}, b={}), table)
    record = publish.look_up(table, name="a")
    expected = dict.fromkeys(DOMAIN_TABLE_SCHEMA.names) | ACCEPTED_ROW | {"domain": "a"}
    assert json.loads(record) == expected | {
        "refresh_date": "2024-01-10T00:00:00.000000"
    }
    with pytest.raises(LookupError):
        publish.look_up(table, name="A")

    results_df = publish.look_up(
        table, names=make_df(spark, "domain", ["a", "a", "A", "b ", None])
    )
    assert collect_rows(results_df, "domain", "found", "record") == [
        (None, False, None),
        ("A", False, None),
        *[("a", True, record)] * 2,
        ("b ", False, None),
    ]


def test_reflag_threats_sets_and_clears_flags_without_changing_other_data(
    spark, stored, tmp_path
):
    phishing = {"is_phishing": True, "decision_flag": False}
    parked = {"is_parked": True, "decision_flag": False}
    publish.publish_domains(
        make_shards_df(
            spark, listed={}, cleared=phishing, still=phishing, parked=parked, other={}
        ),
        stored,
    )
    threat_dfs = make_df(spark, "domain", ["listed", "still", "unprofiled"]), make_df(
        spark, "domain", ["parked"]
    )

    assert collect_rows(
        publish.reflag_threats(stored, *threat_dfs).drop("top_domain_rank")
    ) == [
        ("cleared", False, False, False, True),
        ("listed", True, False, True, False),
        ("parked", False, True, False, False),
    ]
    expected_df = make_shards_df(
        spark,
        listed=phishing,
        cleared={},
        still=phishing,
        parked=parked | {"is_malware": True},
        other={},
    )
    assert_same_rows(stored.read(), expected_df)

    files_before_rerun = list_data_files(tmp_path)
    assert publish.reflag_threats(stored, *threat_dfs).isEmpty()
    assert list_data_files(tmp_path) == files_before_rerun
