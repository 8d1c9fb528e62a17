"""Streaming job that incrementally updates the domain table as profile shards arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from zonesift.operators.dedup import PROFILE_RECENCY
from zonesift.operators.enrichment import enrich_current_profiles
from zonesift.operators.lookups import Lookups
from zonesift.schemas import DOMAIN_TABLE_SCHEMA, PROFILE_SCHEMA, extend_schema
from zonesift.sources.upserts import UpsertTable
from zonesift.streaming.runtime import read_landing_stream, run_available_now

INCOMING_PROFILES_SCHEMA = extend_schema(PROFILE_SCHEMA, "profile_id")
DECISIONS_SCHEMA = extend_schema(DOMAIN_TABLE_SCHEMA, "profile_id")


def keep_current_decisions(
    spark: SparkSession, landing: str, lookups: Lookups, folder: str, as_of: date
) -> DataFrame:
    """Update each domain's decision from its latest profile and return the decisions table.

    Streaming state holds the latest profile per domain, so each micro-batch enriches and upserts only the domains it
    contains, without reading the table.
    """
    table = UpsertTable(spark, f"{folder}/decisions", DECISIONS_SCHEMA, ["domain"])
    profiles_df = read_landing_stream(spark, landing, INCOMING_PROFILES_SCHEMA)
    latest_profile = F.max(
        struct(*PROFILE_RECENCY, *profiles_df.drop("domain", *PROFILE_RECENCY).columns)
    )
    latest_df = (
        profiles_df.groupBy("domain")
        .agg(latest_profile.alias("latest"))
        .select("domain", "latest.*")
    )
    run_available_now(
        latest_df,
        folder,
        lambda batch_df, _batch_id: table.upsert(
            enrich_current_profiles(batch_df, lookups, as_of)
        ),
    )
    return table.read()
