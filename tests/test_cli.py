import json

import pytest

from tests.support import make_lookups, collect_rows, write_archive
from zonesift.cli import COMMANDS, main
from zonesift.plans.lookups import write_lookups
from zonesift.queries.catalog import get_all_queries


def made_up_resolver(question: dict) -> list[str]:
    return (
        ["ns.parking.test."]
        if (question["qname"], question["qtype"]) == ("parked.test", "NS")
        else []
    )


def run_cli(command: str, **options) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_explains_itself(command, capsys):
    with pytest.raises(SystemExit) as stop:
        main([command, "--help"])
    assert stop.value.code == 0
    assert f"zonesift {command}" in capsys.readouterr().out


def test_commands_lead_from_a_zipped_feed_to_a_published_decision(
    spark, tmp_path, capsys
):
    archive = write_archive(
        tmp_path / "feed.zip", {"feed.csv": "Parked.test;;;;;;;\nplain.test;;;;;;;\n"}
    )
    feed, log, profiles, lookups, shards, table, rules = (
        tmp_path / name
        for name in (
            "feed",
            "log",
            "profiles",
            "lookups",
            "shards",
            "table",
            "rules.dat",
        )
    )
    rules.write_text("test\n")
    write_lookups(spark, make_lookups(spark), str(lookups))
    day = "2024-02-01"

    assert run_cli("ingest-full", archives=archive, output=feed) == 0
    assert (
        run_cli("scan", feed=feed, output=log, resolver=f"{__name__}:made_up_resolver")
        == 0
    )
    assert (
        run_cli(
            "profile",
            feed=feed,
            answers=log,
            suffixes=rules,
            output=profiles,
            as_of=day,
        )
        == 0
    )
    assert (
        run_cli(
            "merge-profiles",
            main=profiles,
            daily=profiles,
            table=tmp_path / "main",
            show=0,
        )
        == 0
    )
    assert (
        run_cli(
            "enrich",
            profiles=tmp_path / "main",
            lookups=lookups,
            output=shards,
            as_of=day,
        )
        == 0
    )
    assert run_cli("publish", shards=shards, table=table) == 0
    capsys.readouterr()

    assert run_cli("lookup", table=table, name="parked.test") == 0
    record = json.loads(capsys.readouterr().out)
    assert (record["suffix"], record["is_parked"], record["decision_flag"]) == (
        "test",
        True,
        False,
    )
    assert run_cli("lookup", table=table, name="absent.test") == 1

    assert (
        run_cli("compact", table=table) == run_cli("list-superseded", table=table) == 0
    )
    assert capsys.readouterr().out.split() == [str(min(table.iterdir()))]


def test_a_query_can_be_saved_as_of_another_day(spark, odd_folder, tmp_path):
    assert (
        run_cli(
            "query",
            name="stamp_refresh",
            data=odd_folder,
            as_of="2025-05-05T10:00:00",
            save=tmp_path,
        )
        == 0
    )
    assert set(collect_rows(spark.read.parquet(str(tmp_path)), "refresh_text")) == {
        ("2025-05-05 10:00:00",)
    }


@pytest.mark.parametrize(
    "command, options",
    [("lookup", {"names": "b", "table": "a"}), ("query", {"name": "a", "data": "b"})],
)
def test_an_answer_must_have_a_place_before_its_job_runs(command, options, capsys):
    with pytest.raises(SystemExit):
        run_cli(command, **options)
    assert "--save" in capsys.readouterr().err


def test_all_queries_are_listed(capsys):
    assert run_cli("list-queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_all_queries()
    )


def test_a_failing_stream_exits_with_an_error(spark, tmp_path):
    # A drop that is corrupt on purpose.
    (tmp_path / "drop.parquet").write_text("not Parquet")
    assert run_cli("stream-bursts", landing=tmp_path, folder=tmp_path / "_job") == 1


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"archives": "data/feed.zip", "output": "data"},
        {"archives": "a.zip", "output": "b", "save": "./b/"},
    ],
    ids=["options missing", "output holds the input", "two outputs in one place"],
)
def test_bad_usage_runs_no_job(options):
    with pytest.raises(SystemExit) as stop:
        run_cli("ingest-full", **options)
    assert stop.value.code == 2
