"""End-to-end pipeline from feed domains and DNS answers to published decisions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from zonesift.operators.lookups import Lookups
from zonesift.operators.suffixes import SuffixRules
from zonesift.plans.enrich import build_domain_table
from zonesift.plans.lookups import read_raw_lists, write_lookups
from zonesift.plans.publish import PublishedTable, publish_domains
from zonesift.plans.scan import build_profiles
from zonesift.schemas import DOMAIN_TABLE_SCHEMA, PROFILE_SCHEMA
from zonesift.sources.files import is_complete
from zonesift.sources.generations import GenerationStore
from zonesift.sources.parquet import read_parquet

logger = logging.getLogger(__name__)


def run_pipeline(
    feed: DataFrame,
    answers: DataFrame,
    suffixes: SuffixRules,
    lookups: Lookups,
    work: str,
    table: PublishedTable,
    as_of: datetime,
) -> DataFrame:
    """Write the lookups, profiles and enriched table under ``work``, then publish. Returns the published table.

    A failure aborts all subsequent stages. A restart with the same ``work`` directory and ``as_of`` reuses each
    completed stage, unless one of its upstream stages has to be rerun.
    """
    spark = feed.sparkSession
    run_dir = f"{work}/{as_of:%Y%m%dT%H%M%S}"

    def is_pending(stage: str) -> bool:
        pending = not (
            is_complete(spark, f"{run_dir}/{stage}")
            or GenerationStore(spark, f"{run_dir}/{stage}").current()
        )
        logger.info("stage %s is %s", stage, "due" if pending else "already stored")
        return pending

    lookups_pending = is_pending("lookups")
    profiles_pending = is_pending("profiles")
    if lookups_pending:
        write_lookups(spark, lookups, f"{run_dir}/lookups")
    if profiles_pending:
        build_profiles(feed, answers, suffixes, f"{run_dir}/profiles", as_of)
    if lookups_pending or profiles_pending or is_pending("domains"):
        profiles = read_parquet(spark, f"{run_dir}/profiles", PROFILE_SCHEMA)
        build_domain_table(
            profiles,
            Lookups.load(spark, f"{run_dir}/lookups"),
            f"{run_dir}/domains",
            as_of.date(),
        )
    publish_domains(
        read_parquet(spark, f"{run_dir}/domains", DOMAIN_TABLE_SCHEMA), table
    )
    return table.read()


def feed_to_decision(
    feed: DataFrame,
    answers: DataFrame,
    suffixes: SuffixRules,
    raw_lists: str,
    work: str,
    table: PublishedTable,
    as_of: datetime,
) -> DataFrame:
    """Rebuild the lookups from their raw lists, profile the feed, enrich it and publish the decisions.

    A restart with the same ``work`` directory and ``as_of`` reuses completed stages.
    """
    lookups = read_raw_lists(feed.sparkSession, raw_lists, suffixes)
    return run_pipeline(feed, answers, suffixes, lookups, work, table, as_of)
