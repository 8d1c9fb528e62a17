"""Access to the input tables, each stored as ``<name>.parquet`` in a single folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from zonesift import schemas
from zonesift.operators.dedup import current_profiles
from zonesift.operators.lookups import (
    THREAT_LISTS,
    DecisionLookups,
    Lookups,
    earliest_create_dates,
    extract_threat_domains,
    build_threat_lookup,
    cast_to_lookup_schema,
)
from zonesift.operators.suffixes import SuffixRules


def _lazy_table(name: str, schema: StructType) -> cached_property:
    return cached_property(
        lambda self: self.spark.read.schema(schema).parquet(
            f"{self.folder}/{name}.parquet"
        )
    )


class Tables:
    """Input tables and the datasets commonly derived from them. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    feed_lines = _lazy_table("feed_lines", schemas.FEED_LINES_SCHEMA)
    domain_feed = _lazy_table("domain_feed", schemas.DOMAIN_FEED_SCHEMA)
    dns_answers = _lazy_table("dns_answers", schemas.DNS_ANSWERS_SCHEMA)
    dns_profiles = _lazy_table("dns_profiles", schemas.DNS_PROFILES_SCHEMA)
    http_responses = _lazy_table("http_responses", schemas.HTTP_RESPONSES_SCHEMA)
    translations = _lazy_table("translations", schemas.TRANSLATIONS_SCHEMA)
    domain_lists = _lazy_table("domain_lists", schemas.DOMAIN_LISTS_SCHEMA)
    create_dates = _lazy_table("create_dates", schemas.LOOKUP_SCHEMAS["create_date"])
    mx_lookup = _lazy_table("mx_lookup", schemas.MX_LOOKUP_SCHEMA)
    asn_ranges = _lazy_table("asn_ranges", schemas.LOOKUP_SCHEMAS["asn_ip4"])
    tld_lookup = _lazy_table("tld_lookup", schemas.LOOKUP_SCHEMAS["tld_lookup"])
    suffix_rules = _lazy_table("suffix_rules", schemas.SUFFIX_RULES_SCHEMA)

    def listed(self, *list_names: str) -> DataFrame:
        """Return the rows of ``domain_lists`` that belong to the given lists."""
        return self.domain_lists.filter(col("list_name").isin(*list_names))

    @cached_property
    def suffixes(self) -> SuffixRules:
        """Public suffix rules for splitting host names."""
        return SuffixRules(self.suffix_rules)

    @property
    def current_profiles(self) -> DataFrame:
        """The latest stored DNS profile for each domain."""
        return current_profiles(self.dns_profiles)

    @property
    def threats(self) -> DataFrame:
        """Domains that appear on either threat list directly, not just through a subdomain."""
        return extract_threat_domains(self.listed(*THREAT_LISTS), self.suffixes)

    @property
    def phishing_domains(self) -> DataFrame:
        """Domains that appear on the phishing list directly, not just through a subdomain."""
        return build_threat_lookup(self.listed("phishing"), self.suffixes, "phishing")

    @property
    def malware_domains(self) -> DataFrame:
        """Domains that appear on the malware list directly, not just through a subdomain."""
        return build_threat_lookup(self.listed("malware"), self.suffixes, "malware")

    @property
    def mx_status(self) -> DataFrame:
        """The mail provider lookup."""
        providers_df = self.mx_lookup.filter("kind = 'provider'")
        return cast_to_lookup_schema(
            providers_df.withColumnRenamed("mx_key", "mx_domain"), "mx_status"
        )

    @property
    def mx_suffix(self) -> DataFrame:
        """Suffix-level overrides for the mail provider lookup."""
        overrides_df = self.mx_lookup.filter("kind = 'suffix'")
        return cast_to_lookup_schema(
            overrides_df.withColumnRenamed("mx_key", "suffix"), "mx_suffix"
        )

    @property
    def webmail(self) -> DataFrame:
        """The webmail domain lookup."""
        return cast_to_lookup_schema(self.listed("webmail"), "webmail")

    @property
    def top_1m(self) -> DataFrame:
        """The domain popularity rank lookup."""
        return cast_to_lookup_schema(self.listed("top"), "top_1m")

    @property
    def create_date(self) -> DataFrame:
        """The earliest creation date for each domain."""
        return earliest_create_dates(self.create_dates)

    @property
    def decision_lookups(self) -> DecisionLookups:
        """The lookups needed to compute decisions. Source tables for the other lookups are not loaded."""
        return DecisionLookups(
            self.phishing_domains, self.malware_domains, self.mx_status, self.mx_suffix
        )

    @property
    def lookups(self) -> Lookups:
        """All nine lookups, derived on the fly."""
        return Lookups(
            **vars(self.decision_lookups),
            webmail=self.webmail,
            asn_ip4=self.asn_ranges,
            tld_lookup=self.tld_lookup,
            top_1m=self.top_1m,
            create_date=self.create_date,
        )
