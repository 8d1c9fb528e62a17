"""Build the DNS questions that a scan issues for each domain."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    collect_list,
    concat,
    count,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from zonesift.functions.addresses import reverse_dns_name
from zonesift.functions.values import first_item
from zonesift.operators.answers import QUESTION_KEY, latest_answers, filter_record_rows
from zonesift.operators.joins import allow_skew_split


class QuestionRole(NamedTuple):
    """Template for a DNS question: the host prefix to prepend to the domain, and the record type."""

    prefix: str
    qtype: str


# All questions used to build a profile, each named after the main column it populates.
ROLES = {
    "ns": QuestionRole("", "NS"),
    "a": QuestionRole("", "A"),
    "cname": QuestionRole("", "CNAME"),
    "mx": QuestionRole("", "MX"),
    "www": QuestionRole("www.", "A"),
    "www_cname": QuestionRole("www.", "CNAME"),
    "mail_a": QuestionRole("mail.", "A"),
    "mail_mx": QuestionRole("mail.", "MX"),
    "spf": QuestionRole("", "TXT"),
    "dmarc": QuestionRole("_dmarc.", "TXT"),
    "bimi": QuestionRole("default._bimi.", "TXT"),
    "mail_spf": QuestionRole("mail.", "TXT"),
    "mail_dmarc": QuestionRole("_dmarc.mail.", "TXT"),
}

# Maps each mail policy role to the MX role it depends on, since policies only apply to hosts with an MX answer.
POLICY_PREREQUISITES = {
    "spf": "mx",
    "dmarc": "mx",
    "bimi": "mx",
    "mail_spf": "mail_mx",
    "mail_dmarc": "mail_mx",
}
INITIAL_ROLES = [role for role in ROLES if role not in POLICY_PREREQUISITES]
# Record types of the answers that trigger follow-up questions, and of the follow-ups themselves.
FOLLOW_UP_TRIGGER_TYPES = ("A", "MX")
FOLLOW_UP_TYPES = ("PTR", "TXT")


def _role_array_sql(roles: Iterable[str]) -> str:
    """Build SQL for an array with one struct of ``role``, ``prefix`` and ``asks`` (the record type) per role."""
    struct_template = "named_struct('role', '{}', 'prefix', '{}', 'asks', '{}')"
    return f"array({', '.join(struct_template.format(role, *ROLES[role]) for role in roles)})"


def assign_answer_roles(answers: DataFrame, roles: Iterable[str]) -> DataFrame:
    """Replace each answer's question key with the matching ``domain`` and ``role``.

    An answer can match several: www.example.org is a host of example.org, and may also be listed as a domain itself.
    """
    exploded = answers.selectExpr("*", f"inline({_role_array_sql(roles)})")
    value_cols = [column for column in answers.columns if column not in QUESTION_KEY]
    matched = exploded.filter("qtype = asks AND startswith(qname, prefix)")
    return matched.selectExpr(
        "substr(qname, length(prefix) + 1) AS domain", "role", *value_cols
    )


def pivot_answers_by_domain(answers: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Pivot the answers to one row per ``domain``, with a struct column holding the answer for each role.

    A group has at most one answer per role. These are scattered across partitions, so map-side aggregation
    would not reduce the shuffle.
    """
    role_answers = assign_answer_roles(answers, roles).repartition("domain")
    answer = struct(*role_answers.drop("domain", "role").columns)
    aggregated = role_answers.groupBy("domain").agg(
        map_from_entries(collect_list(struct("role", answer))).alias("of")
    )
    return aggregated.selectExpr(
        "domain", *(f"of['{role}'] AS {role}" for role in roles)
    )


def _repartition_by_domain(df: DataFrame) -> DataFrame:
    """Repartition across all shuffle partitions before each row is exploded into several questions.

    AQE would coalesce partitions based on their size before the explode, but it respects an explicit partition count.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return allow_skew_split(df, "domain").repartition(num_partitions, "domain")


def build_initial_questions(
    domains: DataFrame, roles: Iterable[str] = INITIAL_ROLES
) -> DataFrame:
    """Build the initial questions for every domain, all eight by default, as ``domain``, ``qname`` and ``qtype``."""
    exploded = _repartition_by_domain(domains).selectExpr(
        "domain", f"inline({_role_array_sql(roles)})"
    )
    return exploded.selectExpr("domain", "prefix || domain AS qname", "asks AS qtype")


def build_follow_up_questions(
    domains: DataFrame,
    log: DataFrame,
    with_bimi: bool = False,
    answers: DataFrame | None = None,
) -> DataFrame:
    """Build the distinct follow-ups to the logged initial answers, with the same columns as ``build_initial_questions``.

    These are mail policy lookups for each host with an MX answer, and PTR lookups for the domain's first
    address and for its ``www.`` and ``mail.`` hosts when they have exactly one address. Pass the log's
    ``latest_answers`` for ``FOLLOW_UP_TRIGGER_TYPES`` as ``answers`` if they are already available.
    """

    def build_question(condition: str, qname: Column, qtype: str) -> Column:
        return struct(
            when(expr(condition), qname).alias("qname"), lit(qtype).alias("qtype")
        )

    policy_questions = (
        build_question(
            f"role = '{mx_role}'",
            concat(lit(ROLES[policy_role].prefix), "domain"),
            "TXT",
        )
        for policy_role, mx_role in POLICY_PREREQUISITES.items()
        if with_bimi or policy_role != "bimi"
    )
    needs_ptr = "role = 'a' OR role IN ('www', 'mail_a') AND size(records) = 1"
    ptr_question = build_question(
        needs_ptr, reverse_dns_name(first_item("records")), "PTR"
    )
    trigger_answers = (
        latest_answers(log, *FOLLOW_UP_TRIGGER_TYPES) if answers is None else answers
    )
    role_answers = assign_answer_roles(
        trigger_answers, ["a", "www", "mail_a", "mx", "mail_mx"]
    )
    domain_answers = _repartition_by_domain(
        role_answers.join(domains, "domain", "left_semi")
    )
    questions = domain_answers.select(
        "domain", inline(array(*policy_questions, ptr_question))
    )
    return questions.filter("qname IS NOT NULL").distinct()


def build_scan_questions(domains: DataFrame, log: DataFrame) -> DataFrame:
    """Return a scan's distinct questions, each with the count of ``domains`` that need it and an ``answered`` flag.

    ``round_no`` is 1 for an initial question and 2 for a follow-up.
    """
    initial = build_initial_questions(domains).selectExpr(
        *QUESTION_KEY, "1 AS round_no"
    )
    follow_ups = build_follow_up_questions(domains, log).selectExpr(
        *QUESTION_KEY, "2 AS round_no"
    )
    logged = filter_record_rows(log).selectExpr(*QUESTION_KEY, "NULL AS round_no")
    questions = initial.union(follow_ups).union(logged).groupBy(*QUESTION_KEY)
    return questions.agg(
        F.min("round_no").alias("round_no"),
        count("round_no").alias("domains"),
        bool_or(isnull("round_no")).alias("answered"),
    ).filter("domains > 0")
