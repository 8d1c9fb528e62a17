"""The nine enrichment lookup tables and the transformations that build them from raw lists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BooleanType

from zonesift.operators.suffixes import SuffixRules
from zonesift.schemas import ASN_INTERVALS_SCHEMA, LOOKUP_SCHEMAS, conform_to_schema
from zonesift.sources.buckets import BucketedTable
from zonesift.sources.generations import GenerationStore
from zonesift.sources.parquet import read_parquet

THREAT_LISTS = ("phishing", "malware")
STORED_SCHEMAS = LOOKUP_SCHEMAS | {"asn_pieces": ASN_INTERVALS_SCHEMA}


@dataclass(frozen=True)
class DecisionLookups:
    """The four lookup tables needed to compute ``decision_flag``."""

    phishing_domains: DataFrame
    malware_domains: DataFrame
    mx_status: DataFrame
    mx_suffix: DataFrame


@dataclass(frozen=True)
class Lookups(DecisionLookups):
    """All tables in ``schemas.LOOKUP_SCHEMAS``, any of which may contain duplicate keys.

    Lookups loaded from storage also include the precomputed ASN intervals in ``asn_pieces``.
    """

    webmail: DataFrame
    asn_ip4: DataFrame
    tld_lookup: DataFrame
    top_1m: DataFrame
    create_date: DataFrame
    asn_pieces: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lookups":
        """Load the tables last written by ``plans.lookups.write_lookups``, all pinned to the same generation."""
        generation = GenerationStore(spark, path).current()
        if generation is None:
            raise FileNotFoundError(f"{path} holds no complete set of lookup tables")

        def read_table(name: str) -> DataFrame:
            bucketed = BucketedTable.open(spark, f"{generation}/{name}")
            return (
                bucketed.read()
                if bucketed
                else read_parquet(spark, f"{generation}/{name}", STORED_SCHEMAS[name])
            )

        return cls(**{name: read_table(name) for name in STORED_SCHEMAS})


def extract_threat_domains(hosts: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Return the distinct threat list entries that are themselves registered domains.

    A listed subdomain never flags its parent domain, which may be a legitimate host.
    """
    parsed_hosts = suffixes.split(
        hosts.select("domain").filter("domain != ''"), "domain"
    )
    return parsed_hosts.filter("domain = registered_domain").select("domain").distinct()


def build_threat_lookup(
    hosts: DataFrame, suffixes: SuffixRules, list_name: str
) -> DataFrame:
    """Build the lookup table for the phishing or malware list."""
    return extract_threat_domains(hosts, suffixes).withColumn(
        f"is_{list_name}", lit(True)
    )


def cast_to_lookup_schema(df: DataFrame, lookup_name: str) -> DataFrame:
    """Cast a raw list to the named lookup's schema, keeping all rows. Flags may be numbers or strings like "true"."""
    schema = LOOKUP_SCHEMAS[lookup_name]
    missing_cols = [column for column in schema.names if column not in df.columns]
    if missing_cols:
        raise ValueError(
            f"the list for {lookup_name} lacks the columns {', '.join(missing_cols)}"
        )
    boolean_casts = {
        field.name: coalesce(
            col(field.name).try_cast("long") != 0, col(field.name).try_cast("boolean")
        )
        for field in schema
        if field.dataType == BooleanType()
    }
    return conform_to_schema(df.withColumns(boolean_casts), schema)


def earliest_create_dates(create_dates: DataFrame) -> DataFrame:
    """Return the earliest ``create_date`` for each domain, or null if none of its rows has one."""
    return (
        create_dates.filter("domain IS NOT NULL")
        .groupBy("domain")
        .agg(F.min("create_date").alias("create_date"))
    )


def best_ranks(ranks: DataFrame) -> DataFrame:
    """Return the best (minimum) ``top_domain_rank`` for each ranked domain."""
    ranked = ranks.filter("domain IS NOT NULL AND top_domain_rank IS NOT NULL")
    return ranked.groupBy("domain").agg(
        F.min("top_domain_rank").alias("top_domain_rank")
    )
