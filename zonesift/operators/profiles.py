"""DNS profiles: one wide row per domain, built from the resolver log.

Regardless of how many columns are requested, the log is reduced to one answer per question, and a single shuffle
then groups the answers by domain. Rows stay narrow until after that shuffle.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from zonesift import schemas
from zonesift.functions.addresses import ipv4_to_int, parse_addresses, reverse_dns_name
from zonesift.functions.names import last_label, name_servers, undotted
from zonesift.functions.records import (
    format_hosts,
    format_mx,
    format_records,
    last_record_containing,
    record_host,
)
from zonesift.functions.times import timestamp_literal
from zonesift.functions.values import (
    with_pushdown_barrier,
    first_item,
    last_item,
    placeholder_to_null,
)
from zonesift.operators.answers import latest_answers, filter_record_rows
from zonesift.operators.feed import (
    distinct_domains,
    filter_nonempty_domains,
    with_normalized_domain,
)
from zonesift.operators.joins import skew_join
from zonesift.operators.questions import (
    POLICY_PREREQUISITES,
    ROLES,
    pivot_answers_by_domain,
)
from zonesift.operators.screen import bloom_semi_join
from zonesift.operators.suffixes import SuffixRules
from zonesift.sources.scratch import materialize


@dataclass(frozen=True)
class ScanLayout:
    """Output configuration for a scan type: its schema, the columns copied from the feed, and its placeholders."""

    schema: StructType
    from_feed: tuple[str, ...] = ()
    whole_suffix: bool = False
    no_name_servers: str = "No Result"
    no_spf: str = "None"
    no_dmarc: str = "None"

    @property
    def resolved_columns(self) -> list[str]:
        """The columns derived from the domain name and its DNS answers."""
        return [
            name
            for name in self.schema.names
            if name not in ("domain", "refresh_date", *self.from_feed)
        ]


_FEED_COLUMNS = ("ns", "ip", "country_dm")
CLEAN_LAYOUT = ScanLayout(schemas.PROFILE_SCHEMA)
DAILY_LAYOUT = ScanLayout(
    schemas.DAILY_PROFILE_SCHEMA,
    _FEED_COLUMNS,
    whole_suffix=True,
    no_name_servers="error",
)
REFRESH_LAYOUT = ScanLayout(
    schemas.REFRESH_PROFILE_SCHEMA, _FEED_COLUMNS, no_spf="No SPF", no_dmarc="No DMARC"
)
LAYOUTS = {"clean": CLEAN_LAYOUT, "daily": DAILY_LAYOUT, "refresh": REFRESH_LAYOUT}


# The functions below format a role's answer as a profile column. The answer is the struct column named after the role.


def _addresses(role: str) -> Column:
    return coalesce(format_records(f"{role}.records"), lit("None"))


def _first_address_number(role: str) -> Column:
    return ipv4_to_int(first_item(f"{role}.records"))


def _first_ptr(role: str) -> Column:
    return expr(f"IF({role} IS NULL, 'None', {role}.ptr)")


def _single_address_ptr(role: str) -> Column:
    return expr(
        f"CASE WHEN {role} IS NULL THEN 'None' WHEN size({role}.records) = 1 THEN {role}.ptr END"
    )


def _format_role_hosts(role: str, unanswered: str) -> Column:
    return coalesce(format_hosts(f"{role}.records"), lit(unanswered))


def _format_aliases(role: str) -> Column:
    return lower(_format_role_hosts(role, "None"))


def _format_mail_hosts(role: str) -> Column:
    return coalesce(format_mx(f"{role}.records"), lit("None"))


def _mail_domain(role: str) -> Column:
    return col(f"{role}.registered_domain")


def _mail_suffix(role: str) -> Column:
    return col(f"{role}.public_suffix")


def _if_policy_applies(role: str, policy_text: Column) -> Column:
    return when(
        expr(f"{role} IS NOT NULL AND {POLICY_PREREQUISITES[role]} IS NOT NULL"),
        policy_text,
    ).otherwise("None")


def _last_policy_record(role: str) -> Column:
    return _if_policy_applies(role, last_item(f"{role}.records"))


def _matching_policy_record(role: str, word: str, unmatched: str) -> Column:
    return _if_policy_applies(
        role, coalesce(last_record_containing(f"{role}.records", word), lit(unmatched))
    )


def _column_rules(layout: ScanLayout) -> dict[str, tuple[str, Callable[[str], Column]]]:
    """Map each resolved column to its source role and formatter."""
    format_ns = partial(_format_role_hosts, unanswered=layout.no_name_servers)
    format_spf = partial(_matching_policy_record, word="spf", unmatched=layout.no_spf)
    format_dmarc = partial(
        _matching_policy_record, word="dmarc", unmatched=layout.no_dmarc
    )
    return {
        "ns": ("ns", format_ns),
        "ns1": ("ns", format_ns),
        "a": ("a", _addresses),
        "ip_int": ("a", _first_address_number),
        "ptr": ("a", _first_ptr),
        "cname": ("cname", _format_aliases),
        "mx": ("mx", _format_mail_hosts),
        "mx_domain": ("mx", _mail_domain),
        "mx_suffix": ("mx", _mail_suffix),
        "spf": ("spf", format_spf),
        "dmarc": ("dmarc", format_dmarc),
        "bimi": ("bimi", _last_policy_record),
        "www": ("www", _addresses),
        "www_ptr": ("www", _single_address_ptr),
        "www_cname": ("www_cname", _format_aliases),
        "mail_a": ("mail_a", _addresses),
        "mail_ptr": ("mail_a", _single_address_ptr),
        "mail_mx": ("mail_mx", _format_mail_hosts),
        "mail_mx_domain": ("mail_mx", _mail_domain),
        "mail_mx_suffix": ("mail_mx", _mail_suffix),
        "mail_spf": ("mail_spf", format_spf),
        "mail_dmarc": ("mail_dmarc", format_dmarc),
    }


def required_roles(layout: ScanLayout) -> set[str]:
    """Return the question roles whose answers populate the layout's columns."""
    return {
        role
        for column, (role, _) in _column_rules(layout).items()
        if column in layout.resolved_columns
    }


def _with_ptr_records(answers: DataFrame) -> DataFrame:
    """Enrich each A answer with the ``ptr`` of its first address and drop the PTR answer rows."""
    ptr_lookup = (
        answers.filter("qtype = 'PTR'")
        .select("qname", undotted(last_item("records")))
        .toDF("_reverse", "ptr")
    )
    a_answers = answers.filter("qtype = 'A'").withColumn(
        "_reverse", reverse_dns_name(first_item("records"))
    )
    other_answers = answers.filter("qtype NOT IN ('A', 'PTR')")
    return (
        skew_join(a_answers, ptr_lookup, "_reverse")
        .drop("_reverse")
        .unionByName(other_answers, allowMissingColumns=True)
    )


def _enrich_answers(
    log: DataFrame,
    suffixes: SuffixRules,
    qtypes: set[str],
    with_ptr: bool,
    answers: DataFrame | None,
) -> DataFrame:
    """Return the answers for ``qtypes``, enriching each MX answer with the domain parts of its first host.

    Enrichment is joined once here, on narrow rows, rather than once per role on the wide row.
    """
    if answers is None and with_ptr:
        # Materialize before the self-join so that the log is reduced only once.
        answers = materialize(latest_answers(log, "PTR", *sorted(qtypes)), "answers")
    elif answers is None:
        answers = latest_answers(log, *sorted(qtypes))
    if with_ptr:
        answers = _with_ptr_records(answers)
    if "MX" not in qtypes:
        return answers
    return suffixes.split(
        answers, when(col("qtype") == "MX", record_host(first_item("records")))
    )


def resolve_columns(
    domains: DataFrame,
    log: DataFrame,
    suffixes: SuffixRules,
    columns: Sequence[str],
    layout: ScanLayout = CLEAN_LAYOUT,
    keep: Sequence[str] = (),
    answers: DataFrame | None = None,
) -> DataFrame:
    """Return ``domain`` and the requested profile columns for distinct, normalized domains.

    Only the required record types are read. Columns in ``keep`` are passed through from ``domains`` and must not
    share a name with a required role. Pass the log's ``latest_answers`` as ``answers`` if they are already
    available in a form that is cheap to filter by record type.
    """
    rules = {
        column: rule
        for column, rule in _column_rules(layout).items()
        if column in columns
    }
    roles = {role for role, _ in rules.values()}
    roles |= {
        POLICY_PREREQUISITES[role] for role in roles & POLICY_PREREQUISITES.keys()
    }
    column_exprs = {
        column: formatter(role) for column, (role, formatter) in rules.items()
    }
    if "suffix" in columns:
        domains = suffixes.split(domains, "domain")
        column_exprs["suffix"] = (
            col("public_suffix") if layout.whole_suffix else last_label("public_suffix")
        )
    if roles:
        with_ptr = any(column.endswith("ptr") for column in rules)
        enriched = _enrich_answers(
            log, suffixes, {ROLES[role].qtype for role in roles}, with_ptr, answers
        )
        domains = domains.join(
            pivot_answers_by_domain(enriched, sorted(roles)), "domain", "left"
        )
    return domains.select(
        "domain", *keep, *(column_exprs[column].alias(column) for column in columns)
    )


def profile_domains(
    feed: DataFrame, log: DataFrame, suffixes: SuffixRules, as_of: datetime
) -> DataFrame:
    """Build the 23-column profile of each distinct normalized domain in the feed, timestamped with ``as_of``."""
    profiles = resolve_columns(
        distinct_domains(feed), log, suffixes, CLEAN_LAYOUT.resolved_columns
    )
    return profiles.withColumn("refresh_date", timestamp_literal(as_of))


def attach_profiles(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalize each feed row's domain and left join its profile. Expects at most one profile per domain."""
    return skew_join(with_normalized_domain(feed), profiles, "domain")


def profile_feed_rows(
    feed: DataFrame,
    log: DataFrame,
    suffixes: SuffixRules,
    layout: ScanLayout,
    refresh_date: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns and a profile in the given layout for every feed row. Each domain is profiled once.

    Rows without a domain are retained, with no resolved values and a null ``refresh_date``. If ``keep`` includes
    ``row_id``, duplicate rows are dropped.
    """
    profiles = resolve_columns(
        distinct_domains(feed), log, suffixes, layout.resolved_columns, layout
    )
    feed_rows = feed.select(
        *keep, "domain", *layout.from_feed, refresh_date.alias("refresh_date")
    )
    if "row_id" in keep:
        feed_rows = feed_rows.distinct()
    refresh_date_expr = expr("IF(domain != '', refresh_date, NULL)")
    return (
        attach_profiles(feed_rows, profiles)
        .withColumn("refresh_date", refresh_date_expr)
        .select(*keep, *layout.schema.names)
    )


def filter_log_for_feed(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Filter the log, before any shuffle, to the records needed to profile the feed.

    These are the forward records for the feed's domains and the PTR records for the addresses they resolve to.
    """
    prefix_pattern = "|".join(
        sorted({re.escape(role.prefix) for role in ROLES.values() if role.prefix})
    )

    def strip_prefixes(column: str) -> Column:
        return regexp_replace(column, rf"\A(?:{prefix_pattern})++", "")

    feed_keys = filter_nonempty_domains(feed.select("domain")).select(
        strip_prefixes("domain").alias("_about")
    )
    keyed_log = (
        filter_record_rows(log)
        .filter("qtype != 'PTR'")
        .withColumn("_about", with_pushdown_barrier(strip_prefixes("qname")))
    )
    forward_records = materialize(
        bloom_semi_join(keyed_log, feed_keys).drop("_about"), "records"
    )
    reverse_names = filter_record_rows(forward_records, "A").select(
        reverse_dns_name("rdata").alias("qname")
    )
    return forward_records.unionByName(
        bloom_semi_join(filter_record_rows(log, "PTR"), reverse_names)
    )


def unify_layouts(profiles: DataFrame) -> DataFrame:
    """Deduplicate stored scans of any layout, converting placeholders to nulls and serialized lists to arrays."""
    text_cols = ("mx", "spf", "dmarc", "bimi")
    scans = profiles.select(
        *(
            "profile_id",
            "layout",
            "domain",
            "suffix",
            "country_dm",
            "a",
            "refresh_date",
        ),
        coalesce(placeholder_to_null("ns1"), "ns").alias("ns"),
        *(placeholder_to_null(column).alias(column) for column in text_cols),
    ).distinct()
    return scans.select(
        *("profile_id", "layout", "domain"),
        last_label(nullif("suffix", lit(""))).alias("tld"),
        "country_dm",
        name_servers("ns").alias("name_servers"),
        parse_addresses("a").alias("addresses"),
        *text_cols,
        "refresh_date",
    )
