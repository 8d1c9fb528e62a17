"""Command-line interface: ``python -m zonesift <command> --help``.

Each command maps to a job function. Options are generated from the function's parameters and parsed according
to their type annotations, which keeps the CLI in sync with the job signatures.
"""

import argparse
import inspect
import json
import logging
import os
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zonesift.learning import language, risk
from zonesift.operators.lookups import Lookups
from zonesift.operators.suffixes import SuffixRules
from zonesift.plans import (
    chain,
    crawl,
    digests,
    directory,
    enrich,
    ingest,
    lookups,
    maintenance,
    merge,
    passive_dns,
    publish,
    refresh,
    scan,
)
from zonesift.queries.catalog import get_all_queries
from zonesift.session import build_session
from zonesift.sources.jdbc import JdbcTable
from zonesift.sources.parquet import write_parquet
from zonesift.sources.stored import read_stored
from zonesift.sources.suffix_list import read_suffix_list
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming import crawl as crawl_streams
from zonesift.streaming import decisions
from zonesift.streaming import dns as dns_streams
from zonesift.streaming import feed as feed_streams

logger = logging.getLogger(__name__)

# Holds credentials and any other JDBC options as a JSON object, which keeps them out of process listings.
JDBC_OPTIONS_ENV_VAR = "ZONESIFT_JDBC_OPTIONS"


def run_query(
    spark: SparkSession, name: str, data: str, as_of: datetime | None = None
) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    query = get_all_queries().get(name)
    if query is None:
        raise LookupError(f"there is no query {name}; list-queries names them all")
    return query(spark, data, **({"as_of": as_of} if as_of else {}))


def list_queries() -> str:
    """List the built-in queries with their descriptions."""
    return "\n".join(
        f"{name:<28} {query.__doc__}"
        for name, query in sorted(get_all_queries().items())
    )


COMMANDS: dict[str, Callable] = {
    "ingest-full": ingest.ingest_full_feed,
    "ingest-full-strict": ingest.ingest_full_feed_strict,
    "ingest-daily": ingest.ingest_daily_feed,
    "log-feed": ingest.log_feed_lines,
    "audit-feed": ingest.audit_feed,
    "split": ingest.split_for_scanning,
    "merge-feed": merge.merge_daily_feed,
    "scan": scan.scan_domains,
    "profile": scan.build_profiles,
    "export-arrow": scan.export_arrow_shards,
    "convert-arrow": scan.convert_arrow_shards,
    "unify-profiles": scan.unify_profile_shards,
    "store-profiles": enrich.store_by_domain,
    "merge-profiles": merge.merge_daily_profiles,
    "retire": merge.retire_dropped_domains,
    "passive-dns": passive_dns.fold_into_register,
    "search-passive-dns": passive_dns.search_register,
    "refresh-lookups": lookups.refresh_lookups,
    "enrich": enrich.build_domain_table,
    "enrich-refresh": enrich.process_refresh_shards,
    "publish": publish.publish_domains,
    "reflag": publish.reflag_threats,
    "lookup": publish.look_up,
    "feed-to-decision": chain.feed_to_decision,
    "refresh-cycle": refresh.refresh_cycle,
    "crawl": crawl.crawl_home_pages,
    "archive-pages": crawl.archive_pages,
    "summarize-pages": crawl.summarize_pages,
    "translate": crawl.translate_backlog,
    "crawl-to-summaries": crawl.crawl_to_summaries,
    "site-directory": directory.build_site_directory,
    "threat-screen": digests.store_threat_screen,
    "screen-feed": digests.screen_feed,
    "language-profiles": digests.store_language_profiles,
    "name-summaries": digests.store_name_summaries,
    "learn-language": language.learn_page_language,
    "learn-parking": risk.learn_parking,
    "learn-threats": risk.learn_threats,
    "detect-language": language.detect_page_language,
    "score-parking": risk.score_parking,
    "score-threats": risk.score_threats,
    "daily": feed_streams.scan_daily_files,
    "land-daily": feed_streams.land_daily_feed,
    "stream-profiles": feed_streams.profile_daily_drops,
    "stream-first-seen": feed_streams.register_first_seen,
    "stream-threat-alerts": feed_streams.alert_on_threats,
    "stream-bursts": feed_streams.detect_name_server_bursts,
    "stream-decisions": decisions.keep_current_decisions,
    "stream-dns-failures": dns_streams.watch_failures,
    "stream-record-changes": dns_streams.track_record_changes,
    "stream-sessions": crawl_streams.track_crawl_sessions,
    "stream-feed-to-fetch": crawl_streams.track_feed_to_fetch,
    "compact": maintenance.compact,
    "list-superseded": maintenance.list_superseded,
    "query": run_query,
    "list-queries": list_queries,
}

# Commands that return an unsaved result and so require --save. The others return data they have already written.
_COMMANDS_WITH_RESULTS = "ingest-full-strict audit-feed reflag lookup search-passive-dns screen-feed detect-language query".split()

# Options that point to a directory a job may overwrite.
_OVERWRITTEN_OPTIONS = ("output", "quarantine", "save")
_NON_PATH_OPTIONS = (
    "command",
    "name",
    "value",
    "layout",
    "load",
    "database",
    "compression",
)


def _load_suffix_rules(spark: SparkSession, path: str) -> SuffixRules:
    return SuffixRules(
        read_suffix_list(spark, path)
        if path.endswith((".dat", ".txt"))
        else read_stored(spark, path)
    )


def _open_published_table(spark: SparkSession, target: str) -> publish.PublishedTable:
    if not target.startswith("jdbc:"):
        return publish.stored_domain_table(spark, target)
    url, _, table = target.partition("#")
    return JdbcTable(
        spark,
        url,
        table or "domains_all",
        json.loads(os.environ.get(JDBC_OPTIONS_ENV_VAR, "{}")),
    )


# Converters by parameter type: parsers take only the option string, while loaders also take the SparkSession.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_ARGUMENT_LOADERS = {
    DataFrame: (
        read_stored,
        "Parquet file, folder or glob, or a table that another job stored",
    ),
    SuffixRules: (
        _load_suffix_rules,
        "suffix rules as Parquet, or the Public Suffix List as .dat or .txt",
    ),
    Lookups: (Lookups.load, "folder written by refresh-lookups"),
    UpsertTable: (publish.stored_domain_table, "folder of the published table"),
    publish.PublishedTable: (
        _open_published_table,
        f"folder, or jdbc:URL#table with ${JDBC_OPTIONS_ENV_VAR}",
    ),
    Callable: (
        lambda _spark, name: pkgutil.resolve_name(name),
        "function, as module:name",
    ),
}
_FORMATS = {date: "YYYY-MM-DD", datetime: "YYYY-MM-DD[THH:MM:SS]"}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _get_parameter_type(parameter: inspect.Parameter):
    """Return a parameter's annotated type, stripping ``| None`` and any ``Callable`` type arguments."""
    annotation = parameter.annotation
    if typing.get_origin(annotation) is Callable:
        return Callable
    return (
        typing.get_args(annotation)[0]
        if types.NoneType in typing.get_args(annotation)
        else annotation
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = _get_parameter_type(parameter)
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if typing.get_origin(param_type) is typing.Literal:
        kwargs = {"choices": typing.get_args(param_type)}
    elif param_type in _ARGUMENT_PARSERS:
        kwargs = {
            "type": _ARGUMENT_PARSERS[param_type],
            "metavar": _FORMATS.get(param_type),
        }
    else:
        kwargs = {"help": _ARGUMENT_LOADERS[param_type][1]}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    elif parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(flag, **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="zonesift", description="Domain intelligence on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        return_type = inspect.signature(job).return_annotation
        if DataFrame in (return_type, *typing.get_args(return_type)):
            subparser.add_argument(
                "--save", metavar="PATH", help="write the returned table as Parquet"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=0,
                metavar="ROWS",
                help="also print its first rows",
            )
    return parser


def _find_overwrite_conflict(options: Mapping[str, object]) -> str | None:
    """Return the name of an option whose path is at or under another path that the job overwrites, if any."""
    string_options = {
        name: value for name, value in options.items() if isinstance(value, str)
    }
    paths = {
        name: Path(value).resolve()
        for name, value in string_options.items()
        if name not in _NON_PATH_OPTIONS
    }
    for output_option in paths.keys() & _OVERWRITTEN_OPTIONS:
        for name, path in paths.items():
            if name != output_option and path.is_relative_to(paths[output_option]):
                return name
    return None


def _run_job(job: Callable, args: argparse.Namespace) -> None:
    job_kwargs = {}
    for parameter in inspect.signature(job).parameters.values():
        value = getattr(args, parameter.name, None)
        if parameter.name == "spark":
            value = build_session()
        elif value is not None and _get_parameter_type(parameter) in _ARGUMENT_LOADERS:
            value = _ARGUMENT_LOADERS[_get_parameter_type(parameter)][0](
                build_session(), value
            )
        job_kwargs[parameter.name] = value

    result = job(**job_kwargs)
    if isinstance(result, DataFrame):
        result = write_parquet(result, args.save) if args.save else result
        if args.show:
            result.show(args.show, truncate=False)
    elif isinstance(result, str | int):
        print(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the job fails, and 2 for usage errors."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if conflicting_option := _find_overwrite_conflict(vars(args)):
        parser.error(f"the output would replace the path given as {conflicting_option}")
    prints_one_record = args.command == "lookup" and args.names is None
    if (
        args.command in _COMMANDS_WITH_RESULTS
        and not args.save
        and not prints_one_record
    ):
        parser.error(
            f"{args.command} answers with a table; say with --save where to store it"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zonesift").setLevel(logging.INFO)
    try:
        _run_job(COMMANDS[args.command], args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0
